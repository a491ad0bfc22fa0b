"""Removing passages that recur in a corpus, by content-defined chunks of lines.

A rolling hash over the line hashes gives every gap between two lines a value, and a text is cut where that value is
a local minimum (Bjorner, Blass and Gurevich, "Content-dependent chunking for differential compression", 2010). A
cut depends on the few lines around it alone, so a passage falls into the same chunks wherever it stands.

The chunks from cut to cut lie well inside a passage, and miss a short one altogether. Two more kinds of chunk overlap
them and are just as independent of their surroundings: the lines that decide a cut, and the shortest runs of lines
that are as long as a paragraph. Those runs cover every line with words of any passage of that length.

Chunk hashes find the suspects, and only a suspect's bytes travel to be compared. The documents are shuffled once;
the comparison and the rewrite both read that shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import asdict, dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletlens import limits
from walletlens.llm.rows import (
    column,
    bind_once,
    require_positive,
    row_hash,
    unique_column_name,
)
from walletlens.workspace import (
    SizedFrame,
    get_shuffle_partitions,
    write_out,
    write_and_count,
)

# The copies of one chunk are compared in groups of about this many, each with its own copy of the first.
_COPIES_PER_GROUP = 64


@dataclass(frozen=True)
class ChunkingConfig:
    """How lines are grouped into chunks.

    The rolling hash covers ``window`` lines, and a cut must beat ``radius`` gaps on either side. Cuts are then
    ``2 * radius + 1`` lines apart on average, and each is decided by ``2 * radius + window`` lines. A passage of whole
    lines with more than ``paragraph_words`` words is found wherever the cuts fall. No shorter line is a chunk alone.
    """

    window: int = 2
    radius: int = 1
    paragraph_words: int = 50

    def __post_init__(self) -> None:
        require_positive(**asdict(self))

    def chunks(self, lines: Column) -> Column:
        """The chunks of an array of lines: the ``start`` of each from 0, its ``length`` in lines and its ``hash``."""

        def hashed(line_hashes: Column) -> Column:
            gaps = F.transform(
                line_hashes, lambda _, at: self._rolling_hash(line_hashes, at)
            )
            by_cuts = bind_once(
                bind_once(gaps, self._cuts),
                lambda cuts: F.concat(
                    _spans_between_cuts(cuts, lines), self._around(cuts)
                ),
            )
            return _with_hashes(by_cuts, line_hashes)

        return bind_once(_line_hashes(lines), hashed)

    def paragraphs(self, lines: Column) -> Column:
        """As further chunks, the shortest runs of over ``paragraph_words`` words from and up to each line with words.

        The runs from a passage's last lines reach beyond it, so those lines are covered by the runs up to them.
        """
        least = self.paragraph_words + 1

        def once_per_word(line: Column, at: Column) -> Column:
            # A line that fills a run by itself bounds the same runs however many more words it has.
            return F.array_repeat(at, F.size(F.split(line, r"\S+", least + 1)) - 1)

        spans = bind_once(
            F.flatten(F.transform(lines, once_per_word)),
            lambda word_lines: _word_window_spans(word_lines, least),
        )
        return bind_once(
            _line_hashes(lines), lambda line_hashes: _with_hashes(spans, line_hashes)
        )

    def _rolling_hash(self, line_hashes: Column, gap: Column) -> Column:
        """The cyclic polynomial hash of the lines around the gap before line number ``gap``."""

        def rotated(step: int) -> Column:
            value = F.coalesce(
                F.get(line_hashes, gap + (step - self.window // 2)), F.lit(0)
            )
            return F.shiftleft(value, step).bitwiseOR(
                F.shiftrightunsigned(value, 64 - step)
            )

        return reduce(
            lambda total, step: total.bitwiseXOR(rotated(step)),
            range(1, self.window),
            rotated(0),
        )

    def _cuts(self, gaps: Column) -> Column:
        """The numbers of the lines before which the text is cut."""

        def is_cut(gap: Column, at: Column) -> Column:
            beats = (
                (gap < gaps[at - step]) & (gap <= gaps[at + step])
                for step in range(1, self.radius + 1)
            )
            return F.when(
                (at > self.radius) & (at < F.size(gaps) - self.radius),
                reduce(and_, beats),
            )

        return _indices_where(gaps, is_cut)

    def _around(self, cuts: Column) -> Column:
        before = self.radius + self.window // 2
        length = 2 * self.radius + self.window
        return F.transform(
            cuts, lambda cut: _span(F.greatest(cut - before, F.lit(0)), F.lit(length))
        )


STANDARD_CHUNKING = ChunkingConfig()


def remove_duplicate_chunks(
    docs: DataFrame,
    chunking: ChunkingConfig = STANDARD_CHUNKING,
    id_col: str = "doc_id",
    text_col: str = "text",
    count_col: str = "removed_lines",
) -> DataFrame:
    """Every row with its repeated chunks cut from the text, and the number of lines that it lost in ``count_col``.

    Of chunks with equal bytes, the first stays: the earliest in the document of the smallest id. So the first
    occurrence of a line is never cut. Rows without an id come last, and a hash of the row settles ties between ids.
    Rows that are equal in every column count as one document and all get its result. Null and empty texts stay as they
    are, as do chunks of white space only. A text of any length is read whole, and one that loses every line becomes
    empty. Other columns are kept, one named as ``count_col`` is replaced, and an empty table gives an empty result.
    """
    text = column(text_col)
    lines = F.split(text, "\n")
    note = unique_column_name(docs, "note")

    def with_notes(per_row: DataFrame, how: str) -> DataFrame:
        # The digest needs every column, so both joins ask for the same shuffle of the documents and share it.
        same_row = column(id_col).eqNullSafe(F.col(note).id) & (
            row_hash(docs) == F.col(note).digest
        )
        return docs.join(
            per_row.select(F.struct("*").alias(note)).hint("merge"), same_row, how
        )

    def with_bytes(own: Column) -> Column:
        return F.transform(
            F.col(note).suspects,
            lambda one: one.withField("bytes", _join_lines(_part(own, one))),
        )

    chunks = bind_once(
        lines, lambda own: F.concat(chunking.chunks(own), chunking.paragraphs(own))
    ).alias("chunks")
    suspects = _find_duplicate_candidates(
        docs.select(column(id_col).alias("id"), row_hash(docs).alias("digest"), chunks)
    )
    # Projected apart, so that a long document's list of suspects is not copied along with each of them.
    found = with_notes(suspects, "inner").select(
        f"{note}.id", f"{note}.digest", bind_once(lines, with_bytes).alias("all")
    )
    removals = _verify_duplicates(found.select("id", "digest", F.inline_outer("all")))

    removed = F.col(note).removed
    rewritten = bind_once(lines, lambda own: _remove_spans(own, removed))
    return (
        with_notes(removals, "left")
        .withColumn(note, F.when(removed.isNotNull(), rewritten))
        .withColumns(
            {
                text_col: F.coalesce(F.col(note).text, text),
                count_col: F.coalesce(F.col(note).lost, F.lit(0)),
            }
        )
        .drop(note)
    )


def _span(start: Column, length: Column) -> Column:
    return F.struct(start.alias("start"), length.alias("length"))


def _part(values: Column, span: Column) -> Column:
    return F.slice(values, span["start"] + 1, span["length"])


def _join_lines(lines: Column) -> Column:
    return F.array_join(lines, "\n")


def _indices_where(
    values: Column, condition: Callable[[Column, Column], Column]
) -> Column:
    """The places in an array at which a condition of value and place holds."""
    return F.array_compact(
        F.transform(values, lambda value, at: F.when(condition(value, at), at))
    )


def _spans_between_cuts(cuts: Column, lines: Column) -> Column:
    starts = F.array_prepend(cuts, 0)
    ends = F.array_append(cuts, F.size(lines))
    return F.filter(
        F.zip_with(starts, ends, lambda start, end: _span(start, end - start)),
        lambda s: s["length"] > 1,
    )


def _word_window_spans(word_lines: Column, words: int) -> Column:
    """The spans that hold so many words from a line's start or up to a line's end, given the line of each word."""

    def packed(first: Column) -> Column:
        # Length and start in one number, since an array of structs takes quadratic time to be made distinct.
        start = F.get(word_lines, first)
        last = F.get(word_lines, first + (words - 1))
        return F.shiftleft((last - start + 1).cast("bigint"), 32) + start

    def as_span(run: Column) -> Column:
        return _span(
            run.bitwiseAND(2**32 - 1).cast("int"), F.shiftright(run, 32).cast("int")
        )

    gaps = F.sequence(F.lit(0), F.size(word_lines))
    breaks = F.filter(
        gaps, lambda at: ~F.get(word_lines, at - 1).eqNullSafe(F.get(word_lines, at))
    )
    runs = F.flatten(
        F.transform(breaks, lambda at: F.array(packed(at - words), packed(at)))
    )
    return F.transform(F.array_distinct(F.array_compact(runs)), as_span)


def _remove_spans(lines: Column, spans: Column) -> Column:
    """The ``text`` of the lines outside all spans, and the number of the others as ``lost``."""
    gone = F.flatten(
        F.transform(
            spans,
            lambda span: F.sequence(span["start"], span["start"] + span["length"] - 1),
        )
    )
    kept = F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone),
        lambda at: lines[at],
    )
    return bind_once(
        kept,
        lambda own: F.struct(
            _join_lines(own).alias("text"), (F.size(lines) - F.size(own)).alias("lost")
        ),
    )


def _line_hashes(lines: Column) -> Column:
    return F.transform(lines, lambda line: F.xxhash64(line))


def _with_hashes(spans: Column, line_hashes: Column) -> Column:
    return F.transform(
        spans,
        lambda span: span.withField("hash", _chunk_hash(_part(line_hashes, span))),
    )


def _chunk_hash(line_hashes: Column) -> Column:
    return F.xxhash64(line_hashes)


def _occurrence_sort_key() -> Column:
    """The order in which copies of a chunk claim to be the first."""
    return F.struct(F.isnull("id").alias("nameless"), "id", "digest", "start")


def _filter_duplicate_hashes(chunks: SizedFrame, *aggregates: Column) -> DataFrame:
    """The chunks whose hash recurs, with its number of ``copies`` and further aggregates over them.

    Fewer than n hashes can each have over an n-th of all chunks. Those are broadcast, so the shuffle has no hot key.
    """
    rows = chunks.frame
    census = write_out(
        rows.groupBy("hash")
        .agg(F.count("*").alias("copies"), *aggregates)
        .filter("copies > 1")
    )
    is_hot = F.col("copies") > chunks.rows / limits.BROADCAST_ROWS.of(rows.sparkSession)
    hot = F.broadcast(census.filter(is_hot))
    return (
        rows.join(hot, "hash", "anti")
        .join(census.filter(~is_hot), "hash")
        .unionByName(rows.join(hot, "hash"))
    )


def _find_duplicate_candidates(chunked: DataFrame) -> DataFrame:
    """Per row, its chunks whose hash recurs, each with the groups in which it will be compared."""
    chunks = write_and_count(
        chunked.select("id", "digest", F.inline_outer("chunks")).filter(
            "hash IS NOT NULL"
        )
    )
    # A bare count rules out most chunks. Among the rest, any number of equal rows then counts as one.
    occurrences = write_and_count(
        _filter_duplicate_hashes(chunks).drop("copies").distinct()
    )
    groups = F.least(
        F.ceil(F.col("copies") / _COPIES_PER_GROUP),
        F.lit(get_shuffle_partitions(chunked.sparkSession)),
    )
    own_group = F.pmod(F.xxhash64("digest", "start"), groups)
    is_first = _occurrence_sort_key() == F.col("first")
    suspect = F.struct(
        "start",
        "length",
        "hash",
        F.when(is_first, 0).otherwise(own_group).alias("from_group"),
        F.when(is_first, groups - 1).otherwise(own_group).alias("to_group"),
    )
    return (
        _filter_duplicate_hashes(
            occurrences, F.min(_occurrence_sort_key()).alias("first")
        )
        .groupBy("id", "digest")
        .agg(F.collect_set(suspect).alias("suspects"))
    )


def _verify_duplicates(suspects: DataFrame) -> DataFrame:
    """Per row, the spans of the chunks whose bytes equal those of an earlier chunk."""
    return (
        suspects.filter(F.col("bytes").rlike(r"\S"))
        .withColumn("group", F.explode(F.sequence("from_group", "to_group")))
        .groupBy("hash", "group", "length", "bytes")
        .agg(F.sort_array(F.collect_set(_occurrence_sort_key())).alias("places"))
        .select("length", F.inline(F.slice("places", 2, F.size("places"))))
        .groupBy("id", "digest")
        .agg(F.collect_set(F.struct("start", "length")).alias("removed"))
    )
