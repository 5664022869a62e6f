"""Builders for small test input tables. All test users, events and export lines are synthetic."""

from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from feedgauge import Inputs
from feedgauge.session import create_parameter_df
from feedgauge.sources.schemas import SCHEMAS

RUN_DATE = date(2022, 9, 19)
NOON = "09-18 12:00"


def parse_time(value: str | datetime) -> datetime:
    """Parse a string such as ``09-18 12:00`` into a naive UTC datetime in 2022."""
    return datetime.fromisoformat(f"2022-{value}") if isinstance(value, str) else value


def day(text: str) -> date:
    return parse_time(text).date()


def _make_event(
    user_id: int, time: str | datetime, arrived: str | datetime | None, **overrides
) -> dict:
    received_at = (
        parse_time(arrived) if arrived else parse_time(time) + timedelta(seconds=1)
    )
    timestamps = {
        "time": parse_time(time).replace(tzinfo=UTC),
        "received_at": received_at.replace(tzinfo=UTC),
    }
    return {
        "user_id": user_id,
        "age": 30,
        "gender": 1,
        "os": "iOS",
        **timestamps,
        **overrides,
    }


def view(
    user_id: int, time: str | datetime = NOON, arrived: str | None = None, **columns
) -> dict:
    defaults = {"post_id": 1, "action": "view", "source": "organic", "exp_group": 1}
    return _make_event(user_id, time, arrived, **defaults | columns)


def like(user_id: int, time: str | datetime = NOON, **columns) -> dict:
    return view(user_id, time, action="like", **columns)


def make_message(
    user_id: int,
    receiver_id: int | None,
    time: str | datetime = NOON,
    arrived: str | None = None,
    **columns,
) -> dict:
    return _make_event(user_id, time, arrived, receiver_id=receiver_id, **columns)


def make_engagement_rows(
    user_id: int, likes: int, views: int, time: str = "09-05 12:00", **columns
) -> list:
    """Build feed rows for a user with the given like and view counts."""
    return [like(user_id, time, **columns)] * likes + [
        view(user_id, time, **columns)
    ] * views


def make_job_run(
    run_id: int,
    job: str,
    scheduled_at: str,
    started_at: str,
    state: str | None = "success",
) -> dict:
    timestamps = {
        "scheduled_at": parse_time(scheduled_at),
        "started_at": parse_time(started_at),
    }
    utc_timestamps = {
        name: time.replace(tzinfo=UTC) for name, time in timestamps.items()
    }
    return {
        "run_id": run_id,
        "job": job,
        "attempt": 1,
        "state": state,
        **utc_timestamps,
    }


def _make_chat_message(chat_id: int, kind: str, ts: str) -> dict:
    metric = "digest" if kind == "report" else "views"
    return {
        "chat_id": chat_id,
        "kind": kind,
        "ts": parse_time(ts).replace(tzinfo=UTC),
        "metric": metric,
    }


def make_outbox_entry(
    entry_id: int, message_key: tuple, queued_time: str, text: str | None
) -> dict:
    """Build an outbox row for the message whose ``message_key`` is ``(chat_id, kind, ts)``."""
    queued_at = parse_time(queued_time).replace(tzinfo=UTC)
    return {
        "entry_id": entry_id,
        **_make_chat_message(*message_key),
        "text": text,
        "queued_at": queued_at,
    }


def make_receipt(
    message_key: tuple,
    part_no: int | None,
    attempted_at: str,
    outcome: str | None,
    recorded: str | None = None,
) -> dict:
    timestamps = {
        "attempted_at": parse_time(attempted_at),
        "recorded_at": parse_time(recorded or attempted_at),
    }
    utc_timestamps = {
        name: time.replace(tzinfo=UTC) for name, time in timestamps.items()
    }
    return {
        **_make_chat_message(*message_key),
        "part_no": part_no,
        "outcome": outcome,
        **utc_timestamps,
    }


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table_name]))


def make_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def make_feed_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_input_df(spark, "feed_actions", rows)


def make_messages_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_input_df(spark, "message_actions", rows)


def make_units_df(
    spark: SparkSession, counts_by_arm: dict[int, Iterable[tuple[int, int]]]
) -> DataFrame:
    """Build a DataFrame of experiment units from each arm's (likes, views) pairs."""
    counts = [(arm, *pair) for arm, pairs in counts_by_arm.items() for pair in pairs]
    rows = [
        (arm, user_id, int(likes), int(views), likes / views if views else None)
        for user_id, (arm, likes, views) in enumerate(counts)
    ]
    schema = "exp_group INT, user_id BIGINT, likes BIGINT, views BIGINT, ctr DOUBLE"
    return create_parameter_df(spark, rows, schema)


class InputDataDir:
    """A directory of initially empty input tables that tests append to one file at a time."""

    def __init__(self, spark: SparkSession, path: Path) -> None:
        self.spark, self.path = spark, path
        self.add(**{table_name: [] for table_name in SCHEMAS})

    def add(self, **tables: Iterable[dict]) -> Inputs:
        """Append a Parquet file to each given table, and return ``Inputs`` that include it."""
        for table_name, rows in tables.items():
            table_dir = self.path / f"{table_name}.parquet"
            table_dir.mkdir(parents=True, exist_ok=True)
            file_path = table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
            pq.write_table(make_arrow_table(table_name, rows), file_path)
        return Inputs(self.spark, str(self.path))
