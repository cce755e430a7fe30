"""Model registry that stores model versions, training runs and deployment state in one directory."""

import logging
from collections.abc import Iterable, Mapping
from datetime import datetime
from itertools import chain, count
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from flowguard.clock import as_utc, from_micros
from flowguard.errors import MissingInputError
from flowguard.models.classifiers import MODEL_NAMES
from flowguard.schemas import TABLE_SCHEMAS
from flowguard.sources import files
from flowguard.sources.commits import CommitLog
from flowguard.sources.frames import create_local_dataframe
from flowguard.sources.tables import Table

logger = logging.getLogger(__name__)

INITIAL_VERSION = "initial"
CANDIDATE = "candidate"
REJECTED = "rejected"
ACCEPTED = "accepted"


def run_id_at(started_at: datetime) -> str:
    """Return the training run id, which is the UTC hour the run started in, e.g. ``20250605_00h``."""
    return as_utc(started_at).strftime("%Y%m%d_%Hh")


def get_latest_run_states(run_log: DataFrame) -> DataFrame:
    """Return each run's latest status. Timestamp ties resolve as ``accepted`` > ``rejected`` > ``candidate``."""
    precedence = (
        f"array_position(array('{CANDIDATE}', '{REJECTED}', '{ACCEPTED}'), run_status)"
    )
    return run_log.groupBy("run_id").agg(
        expr(f"max_by(run_status, struct(logged_at, {precedence})) AS run_status"),
        expr("max(logged_at) AS logged_at"),
    )
