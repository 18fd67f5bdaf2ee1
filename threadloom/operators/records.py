"""Parse raw archive lines into typed posts, apply the quality filter and count lines by status."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from threadloom import schemas
from threadloom.functions.json_values import as_type, is_json_null, parse_object
from threadloom.runtime import repartition_if_small
from threadloom.settings import MIN_COMMENTS, MIN_SCORE, MIN_TEXT_LENGTH, MONTHS

KEPT, FILTERED, BAD = "kept", "filtered", "bad"

# A rule validates one key, given its raw JSON value and the typed value that would be stored.
# True passes the line, false filters it out and null marks it as bad.
Rule = Callable[[Column, Column], Column]


def _is_long_text(value: Column, stored: Column) -> Column:
    return F.length(stored) > MIN_TEXT_LENGTH


def _is_present(value: Column, stored: Column) -> Column:
    return F.when(value.isNotNull(), True)


def _is_null(value: Column, stored: Column) -> Column:
    return is_json_null(value)


def _greater_than(threshold: int) -> Rule:
    return lambda value, stored: stored > threshold


@dataclass(frozen=True)
class RecordKind:
    """A post type: its archive file prefix, table schema and ordered validation rules."""

    name: str
    file_prefix: str
    schema: str
    text_key: str
    quality_rules: Mapping[str, Rule]
    basic_rules: Mapping[str, Rule]

    def file_prefixes(self, months: Sequence[str] = MONTHS) -> list[str]:
        """Return the archive file name prefixes for the given ``yyyy-mm`` months."""
        return [self.file_prefix + month for month in months]


SUBMISSIONS = RecordKind(
    name="submissions",
    file_prefix="RS_",
    schema=schemas.SUBMISSIONS,
    text_key="title",
    quality_rules={
        "title": _is_long_text,
        "media": _is_null,
        "score": _greater_than(MIN_SCORE),
        "num_comments": _greater_than(MIN_COMMENTS),
    },
    basic_rules={"media": _is_null},
)
COMMENTS = RecordKind(
    name="comments",
    file_prefix="RC_",
    schema=schemas.COMMENTS,
    text_key="body",
    quality_rules={"body": _is_long_text},
    basic_rules={"body": _is_present},
)
RECORD_KINDS = {kind.name: kind for kind in (SUBMISSIONS, COMMENTS)}


def parse_lines(
    lines: DataFrame, kind: RecordKind, quality_filter: bool = True
) -> DataFrame:
    """Add ``status``, ``reason`` and ``post`` to a batch or streaming DataFrame with a ``line`` column.

    A line that is not exactly one JSON object is marked bad with reason ``json``. Otherwise the first failing rule
    determines the status, and its key is the reason. ``post`` is set only for kept lines: a struct of all table columns
    except ``num``, with the text as ``title`` and null for missing or unparseable fields.
    """
    rules = kind.quality_rules if quality_filter else kind.basic_rules
    fields = {
        kind.text_key if field.name == "title" else field.name: field
        for field in StructType.fromDDL(kind.schema)
        if field.name != "num"
    }
    record, post = F.col("_record"), F.col("_post")
    typed_columns = (
        as_type(record[key], field.dataType.simpleString()).alias(field.name)
        for key, field in fields.items()
    )
    stored_values = {key: post[field.name] for key, field in fields.items()}
    rule_results = {"json": _is_present(record, post)}
    rule_results |= {
        key: rule(record[key], stored_values.get(key, F.lit(None)))
        for key, rule in rules.items()
    }
    return (
        repartition_if_small(lines)
        .select(
            "*",
            parse_object(F.col("line"), fields, sorted(rules.keys() - fields)).alias(
                "_record"
            ),
        )
        .withColumn("_post", F.struct(*typed_columns))
        .withColumn(
            "_failure",
            F.coalesce(
                *(
                    _rule_failure(reason, passed)
                    for reason, passed in rule_results.items()
                )
            ),
        )
        .select(
            *lines.columns,
            F.coalesce("_failure.status", F.lit(KEPT)).alias("status"),
            "_failure.reason",
            F.when(F.col("_failure").isNull(), post).alias("post"),
        )
    )


def select_kept_posts(parsed: DataFrame) -> DataFrame:
    """Return the posts that passed validation, with their ``file_name`` and ``line_no``."""
    return parsed.filter(F.col("status") == KEPT).select(
        "file_name", "line_no", "post.*"
    )


def count_lines(parsed: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Count the read, kept, filtered and bad lines per file. Files listed in ``files`` get a row even if empty."""
    statuses = parsed.select("file_name", "status")
    if files is not None:
        statuses = statuses.unionByName(
            files.select("file_name"), allowMissingColumns=True
        )
    return statuses.groupBy("file_name").agg(
        F.count("status").alias("lines_read"),
        *(
            F.count_if(F.col("status") == status).alias(status)
            for status in (KEPT, FILTERED, BAD)
        ),
    )


def _rule_failure(reason: str, passed: Column) -> Column:
    """Return a ``(status, reason)`` struct if the rule failed, or null if it passed."""
    status = F.when(passed.isNull(), BAD).otherwise(FILTERED)
    return F.when(
        ~passed.eqNullSafe(True),
        F.struct(status.alias("status"), F.lit(reason).alias("reason")),
    )
