"""Jobs that compute dwell times from station feeds and find the longest stays in dwell files."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat

from footfall.analytics import dwell
from footfall.functions.slots import DEFAULT_SLOTS, DaySlots
from footfall.sources.dwell import SEPARATOR, STAY_SCHEMA, read_stays
from footfall.sources.feeds import parse_records
from footfall.sources.text import Paths, read_delimited, read_lines
from footfall.storage import files
from footfall.storage.reports import write_report
from footfall.storage.scratch import cached

logger = logging.getLogger(__name__)

REJECTED_DWELL_PATH = "_failed/stays"


def run_dwell_time(
    spark: SparkSession,
    position_paths: Paths,
    access_paths: Paths,
    output: str,
    boundaries: Sequence[int] = DEFAULT_SLOTS.boundaries,
) -> DataFrame:
    """Write `imsi|loc|time|timelength` lines from the text files of both feeds.

    The format cannot represent an ID containing `|`. Such stays are quarantined as TSV in
    `REJECTED_DWELL_PATH` under the output directory, which dwell file readers ignore. The
    result includes both valid and rejected stays.
    """
    records = parse_records(
        read_lines(spark, position_paths), read_lines(spark, access_paths)
    )
    has_separator = concat("imsi", "loc").contains(SEPARATOR)
    stays = dwell.dwell_time(records, DaySlots(tuple(boundaries)))
    with files.publishing(spark, output) as staging_path, cached(stays):
        write_report(stays.filter(~has_separator), staging_path, sep=SEPARATOR)
        write_report(
            stays.filter(has_separator), f"{staging_path}/{REJECTED_DWELL_PATH}"
        )
    if files.size(spark, f"{output}/{REJECTED_DWELL_PATH}"):
        logger.warning("some stays are set aside in %s/%s", output, REJECTED_DWELL_PATH)
    rejected_stays = read_delimited(
        spark, f"{output}/{REJECTED_DWELL_PATH}", STAY_SCHEMA, "\t"
    )
    return read_stays(spark, output).union(rejected_stays)


def run_top_dwell(
    spark: SparkSession, dwell_paths: Paths, output: str, n: int = 2
) -> DataFrame:
    """Write each subscriber's `n` longest stays at each station, as a dwell file."""
    write_report(
        dwell.top_dwell(read_stays(spark, dwell_paths), n), output, sep=SEPARATOR
    )
    return read_stays(spark, output)


def run_max_dwell(spark: SparkSession, dwell_paths: Paths, output: str) -> DataFrame:
    """Write `imsi|time|maxtime` lines with each subscriber's longest stay in each slot."""
    write_report(dwell.max_dwell(read_stays(spark, dwell_paths)), output, sep=SEPARATOR)
    return read_delimited(
        spark, output, "imsi string, time string, maxtime double", SEPARATOR
    )
