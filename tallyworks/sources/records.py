"""Split delimited files into records in parallel, with support for multiline quoted fields.

Spark assigns each task a byte range of a file, and the task cannot tell whether its first line is inside a
quoted field. A first scan therefore summarizes each range's quote state transition for either initial
state, and a pass over those summaries resolves the actual state of every range. A second scan then assembles
lines into records within each partition. Only fragments of records that cross a range boundary are shuffled.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_and,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    expr,
    instr,
    lag,
    last,
    length,
    lit,
    make_valid_utf8,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    replace,
    rtrim,
    shiftright,
    sort_array,
    split,
    struct,
    when,
    zeroifnull,
)

from tallyworks.operators.joins import union_all
from tallyworks.sources.scratch import materialize_with_metrics

# A quoted field that stays open for more than this many bytes is treated as an unterminated quote.
MAX_FIELD_BYTES = 2**29

# A line's quote state transition. Bit 0 is set if it ends inside a quoted field when starting outside one,
# and bit 1 if it does when starting inside. The other two values reset the state regardless of its prior value.
_FLIPS, _KEEPS = 0b01, 0b10
# File paths are hashed into a fixed number of buckets, regardless of the file count.
_FILE_HASH_BUCKETS = 4096
_FRAGMENT_SCHEMA = "range long, text string, is_first boolean, is_unfinished boolean"


class DelimitedSyntax:
    """Column expressions for parsing the lines, records and fields of delimited text.

    A quote opens a quoted field only at the start of the field, and is escaped by doubling within it. Any
    other quote is literal. Outside quotes, both a carriage return and a line feed terminate a record.
    """

    def __init__(self, separator: str):
        self._separator = separator
        self.separator = "".join(
            rf"\x{{{ord(character):x}}}" for character in separator
        )
        self.quoted_text = '(?:[^"]++|"")*+'
        self.plain_text = (
            rf"[^\r{self.separator}]*+"
            if len(separator) == 1
            else rf"(?:(?!{self.separator})[^\r])*+"
        )
        self.closed_field = f'(?:"{self.quoted_text}"|(?!")){self.plain_text}'
        self.field = f'(?:"{self.quoted_text}"?+)?+{self.plain_text}'

    def ends_inside(self, line: Column, starts_inside: bool) -> Column:
        """Check whether a line ends inside a quoted field."""
        first_field_pattern = (
            f'{self.quoted_text}"{self.plain_text}'
            if starts_inside
            else self.closed_field
        )
        ends_outside = line.rlike(
            rf"\A{first_field_pattern}(?:(?:{self.separator}|\r){self.closed_field})*+\z"
        )
        return when(line.contains('"'), ~ends_outside).otherwise(starts_inside)

    def is_plain(self, line: Column) -> Column:
        """Check whether a line is one correctly quoted record. Excludes whitespace-only lines, which Spark skips."""
        field_pattern = f'(?:"{self.quoted_text}"|(?!"){self.plain_text})'
        has_valid_quoting = ~line.contains('"') | line.rlike(
            rf"\A{field_pattern}(?:{self.separator}{field_pattern})*+\r?\z"
        )
        is_blank = (line < "!") & line.rlike(r"\A(?!\r\z)[\x00-\x20]+\z")
        return has_valid_quoting & _has_no_embedded_cr(line) & ~is_blank

    def records(self, text: Column) -> Column:
        """Split text into records. The text must have no line feeds outside quotes."""
        matches = regexp_extract_all(
            text, lit(rf"(?=[^\r]){self.field}(?:{self.separator}{self.field})*+"), 0
        )
        return when(_has_no_embedded_cr(text), array(rtrim(text, lit("\r")))).otherwise(
            matches
        )

    def fields(self, record: Column) -> Column:
        """Split a record into fields, preserving their quotes."""
        prefixed = concat(lit(self._separator), record)
        matches = regexp_extract_all(prefixed, lit(f"{self.separator}({self.field})"))
        return when(record.contains('"'), matches).otherwise(
            split(record, re.escape(self._separator))
        )

    def value(self, field: Column) -> Column:
        """Unquote and unescape a field. An unquoted empty field becomes null."""
        quoted_text, trailing_text = (
            regexp_extract(field, f'(?s)"({self.quoted_text})"?(.*)', group)
            for group in (1, 2)
        )
        unquoted = concat(replace(quoted_text, lit('""'), lit('"')), trailing_text)
        return when(field.startswith('"'), unquoted).when(field != "", field)


class QuoteScan:
    """Results of the first scan of the files under a path.

    Also identifies plain files, in which every line is a record that Spark's CSV reader parses correctly.
    Files are tracked by hash bucket, so a collision may mark a plain file as non-plain, which only costs time.
    """

    def __init__(
        self,
        syntax: DelimitedSyntax,
        lines: DataFrame,
        ranges_df: DataFrame,
        intricate: list[int],
        crossed: list[int],
    ):
        self._syntax = syntax
        self._lines = lines
        self._ranges = ranges_df
        self._intricate = intricate
        self._crossed = crossed

    @property
    def all_plain(self) -> bool:
        """Whether every file is plain."""
        return not self._intricate

    def is_plain(self) -> Column:
        """Check whether a row's ``file`` is plain. Spark prunes files on this predicate without opening them."""
        return ~_file_hash().isin(self._intricate)

    def other_records(self, header: bool) -> DataFrame:
        """Return ``record, is_unfinished, file, stretch`` for the non-plain files.

        Headers and empty lines are dropped. A record is unfinished if its file ends inside a quoted field.
        ``stretch`` is the chunk ID: ``2 * first_byte`` for records contained in a range, and
        ``2 * first_byte + 1`` for a record that extends past its end.
        """
        complete_df = _build_record_fragments(
            self._lines.filter(~self.is_plain()), self._ranges
        )
        complete_df = complete_df.filter(
            "NOT (is_unfinished OR (is_first AND starts_inside))"
        )
        record_dfs = [
            complete_df.selectExpr(
                "text", "is_first", "is_unfinished", "file", "2 * first_byte AS stretch"
            )
        ]
        if self._crossed:
            boundary_ranges_df = broadcast(
                self._ranges.filter("starts_inside OR ends_inside").select("range")
            )
            boundary_lines_df = self._lines.filter(
                _file_hash().isin(self._crossed)
            ).join(boundary_ranges_df, "range")
            record_dfs.append(
                _merge_fragments(
                    _build_record_fragments(boundary_lines_df, self._ranges)
                )
            )
        exploded_df = union_all(record_dfs).select(
            "*", posexplode(self._syntax.records(col("text"))).alias("pos", "record")
        )
        is_header = expr("is_first AND stretch < 2 AND pos = 0") & lit(header)
        return exploded_df.filter((col("record") != "") & ~is_header).select(
            "record", "is_unfinished", "file", "stretch"
        )


def scan_quotes(
    spark: SparkSession, paths: Sequence[tuple[str, Column]], syntax: DelimitedSyntax
) -> list[QuoteScan]:
    """Scan the files under several paths in one job. Each path is paired with a filter on file ``_metadata``."""
    line_dfs = [
        _read_lines(spark, path, syntax, file_filter) for path, file_filter in paths
    ]
    summaries_df = _summarize_ranges(
        union_all(
            df.withColumn("path", lit(path_index))
            for path_index, df in enumerate(line_dfs)
        )
    )

    def collect_hashes_by_path(condition: Column) -> Column:
        return array(
            *(
                collect_set(when(condition & (col("path") == i), _file_hash()))
                for i in range(len(paths))
            )
        )

    ranges_df, metrics = materialize_with_metrics(
        _resolve_quote_states(summaries_df),
        intricate=collect_hashes_by_path(~col("is_plain")),
        crossed=collect_hashes_by_path(col("ends_inside")),
        stray_quote=F.max(
            when(col("open_bytes") > MAX_FIELD_BYTES, struct("file", "opened_in"))
        ),
    )
    if metrics["stray_quote"]:
        raise ValueError(
            "{} has a quote, after byte {}, that is not closed in time".format(
                *metrics["stray_quote"]
            )
        )
    return [
        QuoteScan(syntax, df, ranges_df.filter(col("path") == path_index), *hashes)
        for path_index, (df, *hashes) in enumerate(
            zip(line_dfs, metrics["intricate"], metrics["crossed"], strict=True)
        )
    ]


def _file_hash() -> Column:
    return pmod(F.hash("file"), _FILE_HASH_BUCKETS)


def _has_no_embedded_cr(text: Column) -> Column:
    return ~text.contains("\r") | (instr(text, "\r") == length(text))


def _read_lines(
    spark: SparkSession, path: str, syntax: DelimitedSyntax, is_wanted: Column
) -> DataFrame:
    """Read each LF-delimited ``line`` with its ``effect`` on the quote state and the byte range it starts in."""
    # Spark sizes file splits by the current core count. Pin the setting so that all scans use the same splits.
    if spark.conf.get("spark.sql.files.minPartitionNum", None) is None:
        spark.conf.set(
            "spark.sql.files.minPartitionNum", spark.sparkContext.defaultParallelism
        )
    from_outside, from_inside = (
        syntax.ends_inside(col("value"), state).cast("int") for state in (False, True)
    )
    return (
        spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
        .filter(is_wanted)
        .select(
            make_valid_utf8("value").alias("line"),
            (from_outside + 2 * from_inside).alias("effect"),
            syntax.is_plain(col("value")).alias("is_plain"),
            expr(
                "xxhash64(_metadata.file_path, _metadata.file_block_start, _metadata.file_block_length) AS range"
            ),
            expr("_metadata.file_path AS file"),
            expr("_metadata.file_block_start AS first_byte"),
            expr(
                "_metadata.file_block_start + _metadata.file_block_length AS end_byte"
            ),
        )
    )


def _summarize_ranges(lines: DataFrame) -> DataFrame:
    """Compute each range's quote state at its last reset (``settled``), if any, and the ``flips`` since then."""
    # monotonically_increasing_id only advances when its branch is evaluated, so it counts only flips and resets.
    transition_id = when(col("effect") != _KEEPS, monotonically_increasing_id())
    last_reset = F.max(
        when(col("effect") != _FLIPS, 2 * col("turn") + col("effect") % 2)
    )
    return (
        lines.withColumn("turn", transition_id)
        .groupBy("path", "range", "file", "first_byte", "end_byte")
        .agg(
            (last_reset % 2).alias("settled"),
            coalesce(F.max("turn") - shiftright(last_reset, 1), count("turn")).alias(
                "flips"
            ),
            bool_and("is_plain").alias("is_plain"),
            bool_and(col("effect") >= _KEEPS).alias("never_closes"),
        )
    )


def _resolve_quote_states(summaries_df: DataFrame) -> DataFrame:
    """Add columns for whether each range starts and ends inside quotes, and the range where the open record began."""
    cumulative_window = Window.partitionBy("path", "file").orderBy("first_byte")
    preceding_window = cumulative_window.rowsBetween(Window.unboundedPreceding, -1)
    # A reset state minus all preceding flips gives the equivalent initial state of a file with only flips.
    initial_state = last(expr("settled - (all_flips - flips)"), ignorenulls=True).over(
        cumulative_window
    )
    is_within_record = col("starts_inside") & col("never_closes")
    opening_range = last(
        when(~is_within_record, struct("first_byte", "end_byte")), ignorenulls=True
    ).over(preceding_window)
    return (
        summaries_df.withColumn("all_flips", F.sum("flips").over(cumulative_window))
        .withColumn(
            "ends_inside", pmod(zeroifnull(initial_state) + col("all_flips"), 2) == 1
        )
        .withColumn(
            "starts_inside", lag("ends_inside", 1, False).over(cumulative_window)
        )
        .withColumn("opened_in", opening_range["first_byte"])
        .withColumn(
            "open_bytes",
            when(is_within_record, col("end_byte") - opening_range["end_byte"]),
        )
    )


def _build_record_fragments(lines: DataFrame, ranges_df: DataFrame) -> DataFrame:
    """Assemble each range's lines into complete records, or fragments where a record crosses its boundary.

    The joins must preserve line order. They broadcast one row per range, as many as Spark's own plan holds.
    """
    start_state = coalesce(
        "starts_inside", raise_error("the files were cut differently by two scans")
    )
    with_state_df = lines.join(
        broadcast(ranges_df.select("range", "starts_inside")), "range", "left"
    )
    with_state_df = with_state_df.select(
        "range", start_state.alias("starts_inside"), "effect", "line"
    )
    range_metadata_df = ranges_df.select(
        "range", "file", "first_byte", "starts_inside", "opened_in"
    )
    return with_state_df.mapInArrow(_join_lines, _FRAGMENT_SCHEMA).join(
        broadcast(range_metadata_df), "range"
    )


def _merge_fragments(fragments_df: DataFrame) -> DataFrame:
    """Reassemble records that span ranges. Each forms its own chunk, ordered right after its starting range."""
    is_continuation = col("is_first") & col("starts_inside")
    start_range_offset = when(is_continuation, col("opened_in")).otherwise(
        col("first_byte")
    )
    return (
        fragments_df.filter(is_continuation | col("is_unfinished"))
        .groupBy("file", (2 * start_range_offset + 1).alias("stretch"))
        .agg(
            array_join(
                sort_array(collect_list(struct("first_byte", "text")))["text"], "\n"
            ).alias("text"),
            min_by("is_first", "first_byte").alias("is_first"),
            bool_and("is_unfinished").alias("is_unfinished"),
        )
    )


def _join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def build_fragments(
        range_id: pa.Scalar,
        lines: pa.Array,
        end_offsets: Iterable[int],
        is_unfinished: bool,
    ) -> dict:
        texts = pc.binary_join(
            pa.ListArray.from_arrays(np.append(0, end_offsets).astype(np.int32), lines),
            "\n",
        )
        flags = {
            "is_first": np.zeros(len(texts), bool),
            "is_unfinished": np.full(len(texts), is_unfinished),
        }
        return {"range": pa.repeat(range_id, len(texts)), "text": texts, **flags}

    for range_id, range_batches in groupby(
        _split_batches_by_range(batches), lambda batch: batch["range"][0]
    ):
        buffer, state, first_emitted = [], None, False
        for batch in range_batches:
            states = _compute_quote_states(
                batch["effect"].to_numpy(),
                batch["starts_inside"][0].as_py() if state is None else state,
            )
            end_offsets, state = (
                np.flatnonzero(states == 0) + 1 + sum(map(len, buffer)),
                states[-1],
            )
            buffer.append(batch["line"].cast(pa.string()))
            if len(end_offsets):
                buffered_lines = pa.concat_arrays(buffer)
                fragments = build_fragments(
                    range_id, buffered_lines, end_offsets, is_unfinished=False
                )
                buffer = [buffered_lines[end_offsets[-1] :]]
                if not first_emitted:
                    non_empty_indices = np.flatnonzero(
                        pc.binary_length(
                            pc.ascii_trim(fragments["text"], "\r")
                        ).to_numpy()
                    )
                    fragments["is_first"][non_empty_indices[:1]], first_emitted = (
                        True,
                        len(non_empty_indices) > 0,
                    )
                yield pa.record_batch(fragments)
        if state:
            remaining_lines = pa.concat_arrays(buffer)
            yield pa.record_batch(
                build_fragments(
                    range_id,
                    remaining_lines,
                    [len(remaining_lines)],
                    is_unfinished=True,
                )
                | {"is_first": [not first_emitted]}
            )


def _split_batches_by_range(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        start_offsets = np.flatnonzero(np.diff(batch["range"].to_numpy())) + 1
        yield from (
            batch[start:end] for start, end in pairwise([0, *start_offsets, len(batch)])
        )


def _compute_quote_states(effects: np.ndarray, start: int) -> np.ndarray:
    """Return the quote state after each consecutive line: 1 if it ends inside a quoted field, otherwise 0."""
    flip_counts = np.cumsum(effects == _FLIPS)
    last_reset_index = np.maximum.accumulate(
        np.where(np.isin(effects, (_FLIPS, _KEEPS)), -1, np.arange(len(effects)))
    )
    return (
        flip_counts
        + np.where(
            last_reset_index < 0,
            start,
            effects[last_reset_index] - flip_counts[last_reset_index],
        )
    ) % 2
