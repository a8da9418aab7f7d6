"""Assemble multiline CSV records (quoted line breaks) without reading a file sequentially.

Whether a line starts inside quotes depends on every preceding line. However, a line applies one of
only four state transitions: keep the state, toggle it, or reset it to inside or to outside. A block
of lines reduces to one of the same four. Each block is therefore evaluated for both possible start
states, and a prefix scan over one summary row per block determines the actual one.

Quoting follows the usual rules: a quote opens a cell only at its start, and is doubled inside.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillbook.functions.csv import ends_in_quotes
from tillbook.functions.text import strip_trailing_carriage_return
from tillbook.operators.relational import lookup
from tillbook.operators.running import BLOCK_ROWS
from tillbook.schemas import POSITION_COLUMNS
from tillbook.workspace import materialize

_OUTSIDE, _INSIDE = _STATES = (0, 1)


@dataclass(frozen=True)
class TextLines:
    """Files split on line feeds into rows of ``source_file``, ``row_pos`` and ``line_text``.

    ``has_open_quotes`` is true if any line, parsed on its own, ends inside quotes. The optional
    ``splits`` has one row per split of each ``source_file``, with the position of its last such
    line as ``last_open``. Providing it avoids a scan of the lines.
    """

    cut: DataFrame
    has_open_quotes: bool
    splits: DataFrame | None = None

    @classmethod
    def of_blocks(cls, blocks: DataFrame, has_open_quotes: bool) -> TextLines:
        """Build from each ``file_path``'s ``text`` blocks of whole lines, from ``first_pos`` on."""
        exploded = blocks.select(
            "file_path", "first_pos", F.posexplode(F.split("text", "\n"))
        )
        lines = exploded.select("file_path", F.col("first_pos") + F.col("pos"), "col")
        return cls(lines.toDF(*POSITION_COLUMNS, "line_text"), has_open_quotes)

    @property
    def lines(self) -> DataFrame:
        """The physical lines, without line terminators."""
        return self.cut.withColumn(
            "line_text", strip_trailing_carriage_return("line_text")
        )

    def union(self, other: TextLines) -> TextLines:
        return TextLines(
            self.cut.union(other.cut), self.has_open_quotes or other.has_open_quotes
        )

    def records(self, skip_lines: int = 0, block_rows: int = BLOCK_ROWS) -> DataFrame:
        """Return the records after each file's first ``skip_lines`` lines.

        A record has the position of its first line. Empty lines between records are dropped. A
        record with an unclosed quote extends to the end of its file, so it is returned in chunks of
        ``block_rows`` lines. These chunks have the record's first line number in ``open_from``,
        which is otherwise null. Only files with open quotes are shuffled.
        """
        lines = self.cut.filter(F.col("row_pos") > skip_lines)
        records = lines.withColumn("open_from", F.lit(None).cast("long"))
        if self.has_open_quotes:
            files = materialize(self._files(skip_lines), "files")
            affected_files = files.filter("is_affected").select("source_file")
            merged = _merge_multiline_records(
                lookup(lines, affected_files, ["source_file"], "left_semi"), block_rows
            )
            if files.filter("not is_affected").isEmpty():
                records = records.limit(0)
            records = lookup(
                records, affected_files, ["source_file"], "left_anti"
            ).unionByName(merged)
        is_record = ~F.col("line_text").isin("", "\r") | F.col("open_from").isNotNull()
        return records.filter(is_record).withColumn(
            "line_text", strip_trailing_carriage_return("line_text")
        )

    def _files(self, skip_lines: int) -> DataFrame:
        """Flag each file as ``is_affected`` if it has an open quote after the skipped lines."""
        splits = self.splits
        if splits is None:
            last_open = F.when(ends_in_quotes("line_text"), F.col("row_pos"))
            splits = self.cut.withColumn("last_open", last_open)
        is_affected = F.count_if(F.col("last_open") > skip_lines) > 0
        return splits.groupBy("source_file").agg(is_affected.alias("is_affected"))


def materialize_text(df: DataFrame, text_column: str) -> tuple[DataFrame, bool]:
    """Materialize rows of one or more text lines, detecting open quotes in the same pass.

    Return the materialized rows with an ``is_open`` column, and whether it is true for any row.
    """
    is_open = F.col(text_column).contains('"') & F.exists(
        F.split(text_column, "\n"), ends_in_quotes
    )
    materialized = materialize(df.withColumn("is_open", is_open), "text")
    return materialized, not materialized.filter("is_open").isEmpty()


def _with_quote_states(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Add whether each transition starts ``inside`` quotes, for both possible initial states.

    A transition ``opens`` if it goes from outside quotes to inside, and ``stays`` if it goes from
    inside to inside. After the most recent state reset, every opening transition toggles the state.
    """
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    resets_state = F.col("opens") == F.col("stays")
    toggle_count = F.col("flips")
    inside_by_state = [
        (toggle_count - F.coalesce("flips_settled", F.lit(state))) % 2 != 0
        for state in _STATES
    ]
    return (
        transitions.withColumn("flips", F.count_if("opens").over(preceding_window))
        .withColumn(
            "flips_settled",
            F.max(F.when(resets_state, toggle_count)).over(preceding_window),
        )
        .withColumn("inside", F.array(*inside_by_state))
    )


def _ends_inside_quotes(initial_state: Column | int) -> Column:
    return F.when(F.col("inside")[initial_state], F.col("stays")).otherwise(
        F.col("opens")
    )


def _resolve_block_start_states(lines: DataFrame) -> DataFrame:
    """Resolve the actual start ``state`` of each block.

    Also return the start positions of the record ``carried`` over from preceding blocks and of the
    file's ``unclosed`` record, if any.
    """
    blocks = lines.groupBy("source_file", "block").agg(
        F.max_by(_ends_inside_quotes(_OUTSIDE), "row_pos").alias("opens"),
        F.max_by(_ends_inside_quotes(_INSIDE), "row_pos").alias("stays"),
        F.array(*(F.max(F.col("starts")[state]) for state in _STATES)).alias("starts"),
    )
    file_window = Window.partitionBy("source_file").orderBy("block")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    state = F.col("inside")[_OUTSIDE].cast("int")
    last_start = F.max(F.col("starts")[state])
    ends_open = F.last(_ends_inside_quotes(_OUTSIDE))
    return _with_quote_states(blocks, file_window).select(
        "source_file",
        "block",
        state.alias("state"),
        last_start.over(preceding_window).alias("carried"),
        F.when(ends_open.over(full_window), last_start.over(full_window)).alias(
            "unclosed"
        ),
    )


def _merge_multiline_records(lines: DataFrame, block_rows: int) -> DataFrame:
    position = F.col("row_pos")
    first_line = F.col("first_line")
    transitions = lines.withColumns(
        {
            "block": position - position % block_rows,
            "opens": ends_in_quotes("line_text"),
            "stays": ends_in_quotes(F.concat(F.lit('"'), "line_text")),
        }
    )
    block_window = Window.partitionBy("source_file", "block").orderBy(position)
    record_starts = (
        F.max(F.when(~F.col("inside")[state], position)).over(block_window)
        for state in _STATES
    )
    with_states = _with_quote_states(transitions, block_window).withColumn(
        "starts", F.array(*record_starts)
    )
    record_lines = (
        with_states.join(
            _resolve_block_start_states(with_states), ["source_file", "block"]
        )
        .withColumn(
            "first_line", F.coalesce(F.col("starts")[F.col("state")], "carried")
        )
        .withColumn("open_from", F.when(first_line == F.col("unclosed"), first_line))
        .withColumn(
            "is_whole", (first_line == position) & ~_ends_inside_quotes(F.col("state"))
        )
    )
    record_lines = materialize(
        record_lines.select(*lines.columns, first_line, "open_from", "is_whole"),
        "records",
    )

    chunk_start = F.coalesce(
        position - (position - F.col("open_from")) % block_rows, first_line
    )
    ordered_lines = F.sort_array(F.collect_list(F.struct(position, "line_text")))[
        "line_text"
    ]
    multiline = record_lines.filter("not is_whole").groupBy(
        "source_file", chunk_start.alias("start"), "open_from"
    )
    multiline = multiline.agg(F.array_join(ordered_lines, "\n").alias("line_text"))
    single_line = record_lines.filter("is_whole").select(*lines.columns, "open_from")
    return single_line.unionByName(multiline.withColumnRenamed("start", "row_pos"))
