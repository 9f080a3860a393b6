"""Parse delimited files into records and fields.

In multiline mode, Spark's CSV reader processes each file in a single task and normalizes line
endings inside quoted fields. These functions preserve every character and read large files with
the same parallelism as any text file.

A field that starts with a double quote runs to the next unescaped double quote and may contain
separators, line breaks and doubled quotes. Backslashes, and quotes elsewhere, are literal.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    lag,
    last,
    left,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    replace,
    sort_array,
    struct,
    transform,
    when,
)

from mailscope.scratch import stage_as_parquet
from mailscope.session import MAX_WHOLE_FILE_BYTES

_QUOTED_TEXT = '(?:[^"]++|"")*+'
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_TRACKED_LINES_SCHEMA = (
    "path string, split bigint, position bigint, record string, "
    "opened boolean, stayed boolean, opens boolean, stays boolean, "
    "begun_outside bigint, begun_inside bigint"
)


def split_fields(record: Column, separator: str, quoted: bool = True) -> Column:
    """Split a record into an array of unquoted fields. The record must have no unclosed quote."""
    escaped_sep = re.escape(separator)
    plain_fields = F.split(record, escaped_sep)
    if not quoted:
        return plain_fields

    def unquote(field: Column) -> Column:
        quoted_text, suffix = (
            regexp_extract(field, f'(?s)"({_QUOTED_TEXT})"(.*)', n) for n in (1, 2)
        )
        unquoted = concat(replace(quoted_text, lit('""'), lit('"')), suffix)
        return when(field.startswith('"'), unquoted).otherwise(field)

    field_pattern = f'((?:"{_QUOTED_TEXT}")?+[^{escaped_sep}]*+){escaped_sep}'
    fields = regexp_extract_all(concat(record, lit(separator)), lit(field_pattern), 1)
    return when(record.contains('"'), transform(fields, unquote)).otherwise(
        plain_fields
    )


def _has_unclosed_quote(text: Column, separator: str) -> Column:
    escaped_sep = re.escape(separator)
    closed_field_pattern = f'(?:"{_QUOTED_TEXT}"|(?!"))[^{escaped_sep}]*+'
    return text.rlike(rf'\A(?:{closed_field_pattern}{escaped_sep})*+"{_QUOTED_TEXT}\z')


def read_records(
    spark: SparkSession, path: str, separator: str, quoted: bool = True
) -> DataFrame:
    """Read each LF- or CRLF-terminated ``record`` and its file ``path``, at or below ``path``.

    If a quote is never closed, each line from that record on is returned as a separate row flagged
    ``unclosed``. These lines are not concatenated, since they could make up most of the file.
    """
    reader = spark.read.option("recursiveFileLookup", True)
    lines_df = reader.text(path, lineSep="\n")
    file_path = col("_metadata.file_path").alias("path")
    unclosed_flag = lit(False).alias("unclosed")
    if not quoted:
        records_df = lines_df.select(
            file_path, col("value").alias("record"), unclosed_flag
        )
    else:
        is_small = col("_metadata.file_size") <= MAX_WHOLE_FILE_BYTES.get(spark)
        exploded_record = explode(_split_records(col("value"), separator)).alias(
            "record"
        )
        small_files_df = reader.text(path, wholetext=True).filter(is_small)
        records_df = _split_unclosed_records(
            small_files_df.select(file_path, exploded_record), separator
        )
        if not lines_df.filter(~is_small).isEmpty():
            records_df = records_df.union(
                _join_lines(lines_df.filter(~is_small), separator)
            )
    record = col("record")
    trimmed = when(record.endswith("\r"), left(record, length(record) - 1)).otherwise(
        record
    )
    return records_df.withColumn("record", trimmed)


def _split_records(text: Column, separator: str) -> Column:
    escaped_sep = re.escape(separator)
    field_pattern = rf'(?:"{_QUOTED_TEXT}"?+)?+[^{escaped_sep}\n]*+'
    record_pattern = rf"(?:\A{_BYTE_ORDER_MARK})?+({field_pattern}(?:{escaped_sep}{field_pattern})*+)\n?+"
    is_plain = ~text.contains('"') & ~text.startswith(_BYTE_ORDER_MARK)
    matches = regexp_extract_all(text, lit(record_pattern), 1)
    return when(is_plain, F.split(text, "\n")).otherwise(matches)


def _split_unclosed_records(records_df: DataFrame, separator: str) -> DataFrame:
    record = col("record")
    is_unclosed = record.contains('"') & _has_unclosed_quote(record, separator)
    flagged_df = records_df.withColumn("unclosed", is_unclosed)
    lines = when(col("unclosed"), F.split(record, "\n")).otherwise(array(record))
    return flagged_df.select("path", explode(lines).alias("record"), "unclosed")


def _join_lines(text_df: DataFrame, separator: str) -> DataFrame:
    """Reassemble the lines of large files into records. Single-line records are never shuffled."""
    file_window = Window.partitionBy("path").orderBy("split")
    line = col("value")
    has_quote = line.contains('"')
    lines_df = text_df.select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("position"),
        line.alias("record"),
        (has_quote & _has_unclosed_quote(line, separator)).alias("opens"),
        (~has_quote | _has_unclosed_quote(concat(lit('"'), line), separator)).alias(
            "stays"
        ),
    )
    lines_df = stage_as_parquet(
        lines_df.mapInArrow(_track_quote_state, _TRACKED_LINES_SCHEMA), "lines"
    )

    splits_df = lines_df.groupBy("path", "split").agg(
        *(
            max_by(state_column, "position").alias(state_column)
            for state_column in ("opens", "stays")
        )
    )
    initial_states_df = _accumulate_quote_state(splits_df, file_window).select(
        "path", "split", col("opened").alias("in_quote")
    )
    starts_in_quote = when(col("in_quote"), col("stayed")).otherwise(col("opened"))
    ends_in_quote = when(col("in_quote"), col("stays")).otherwise(col("opens"))
    start_count = when(col("in_quote"), col("begun_inside")).otherwise(
        col("begun_outside")
    )
    # Safe to broadcast: one row per input split, and the driver already holds a list of those.
    lines_df = lines_df.join(broadcast(initial_states_df), ["path", "split"])
    single_line_df = lines_df.filter(~starts_in_quote & ~ends_in_quote).select(
        "path", "record", lit(False)
    )
    fragments_df = lines_df.filter(starts_in_quote | ends_in_quote).select(
        "path",
        "split",
        "position",
        "record",
        start_count.alias("begun"),
        (~ends_in_quote).alias("ends"),
    )
    return single_line_df.union(
        _join_fragments(stage_as_parquet(fragments_df, "fragments"), file_window)
    )


def _track_quote_state(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Track quote state like :func:`_accumulate_quote_state`, over each split's lines in read order.

    Also keeps a running count of multiline records started, for both initial states of the split
    (outside and inside a quote). A window function would hold the whole split in memory.
    """
    current_split = None
    for lines in itertools.chain.from_iterable(map(_slice_by_split, batches)):
        if (
            split := (lines["path"][0].as_py(), lines["split"][0].as_py())
        ) != current_split:
            current_split = split
            state_after = np.array([[False], [True]])
            start_counts = np.zeros((2, 1), np.int64)
        opens, stays = (
            np.asarray(lines[state_column]) for state_column in ("opens", "stays")
        )
        flips = np.cumsum(opens & ~stays)
        initial_state = state_after[:, -1:]
        last_set = np.maximum.accumulate(
            np.where(opens == stays, np.arange(len(lines)), -1)
        )
        state_after = (
            np.where(last_set < 0, initial_state, (opens + flips)[last_set]) + flips
        ) % 2 == 1
        state_before = np.hstack([initial_state, state_after[:, :-1]])
        start_counts = start_counts[:, -1:] + np.cumsum(
            state_after & ~state_before, axis=1
        )
        base_batch = lines.drop_columns(["opens", "stays"])
        new_column_names = (
            "opened",
            "stayed",
            "opens",
            "stays",
            "begun_outside",
            "begun_inside",
        )
        columns = [
            *base_batch.columns,
            *map(pa.array, (*state_before, *state_after, *start_counts)),
        ]
        yield pa.record_batch(columns, [*base_batch.column_names, *new_column_names])


def _slice_by_split(lines: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    run_ends = np.union1d(
        *(pc.run_end_encode(lines[name]).run_ends for name in ("path", "split"))
    )
    return (
        lines[start:end] for start, end in itertools.pairwise([0, *run_ends.tolist()])
    )


def _accumulate_quote_state(segments_df: DataFrame, window: WindowSpec) -> DataFrame:
    """Compute the cumulative quote state from each text segment's state transition.

    ``opens`` is whether the text ends inside a quote if it starts outside one, and ``stays`` is
    the same if it starts inside one. In the result, both cover all text through the segment, while
    ``opened`` and ``stayed`` cover the text before it. A segment either preserves, flips or sets
    the state, so the state follows from the last segment that set it and the number of flips since.
    """
    opens = col("opens")
    stays = col("stays")
    flips = col("flips")
    last_set = last(when(opens == stays, opens.cast("int") + flips), ignorenulls=True)
    return (
        segments_df.withColumn("flips", count_if(opens & ~stays).over(window))
        .withColumn("last_set", last_set.over(window))
        .withColumns(
            {
                state_column: (coalesce("last_set", lit(initial_state)) + flips) % 2
                == 1
                for initial_state, state_column in enumerate(("opens", "stays"))
            }
        )
        .withColumn("opened", lag(opens, default=False).over(window))
        .withColumn("stayed", lag(stays, default=True).over(window))
        .drop("flips", "last_set")
    )


def _join_fragments(fragments_df: DataFrame, file_window: WindowSpec) -> DataFrame:
    """Number the multiline records within each file and concatenate their fragments."""
    splits_df = fragments_df.groupBy("path", "split").agg(
        F.max("begun").alias("begun"), count_if("ends").alias("ended")
    )
    offsets_df = splits_df.select(
        "path",
        "split",
        (F.sum("begun").over(file_window) - col("begun")).alias("earlier"),
        F.sum("ended").over(Window.partitionBy("path")).alias("closed"),
    )
    numbered_df = fragments_df.join(offsets_df, ["path", "split"]).withColumn(
        "record_no", col("earlier") + col("begun")
    )
    is_closed = col("record_no") <= col("closed")
    sorted_lines = sort_array(collect_list(struct("split", "position", "record")))[
        "record"
    ]
    by_record = numbered_df.filter(is_closed).groupBy("path", "record_no")
    assembled_df = by_record.agg(array_join(sorted_lines, "\n").alias("record"))
    unclosed_df = numbered_df.filter(~is_closed).select("path", "record", lit(True))
    return assembled_df.select("path", "record", lit(False)).union(unclosed_df)
