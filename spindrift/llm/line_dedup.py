"""Deleting repeated runs of lines by winnowing, with built-in functions only.

A run is a stretch of non-blank lines that is long enough, in lines or in characters. A window is
the shortest run from some line on, and its fingerprint is the smallest of its line hashes. Every
run holds a window, so all its occurrences share a fingerprint (Schleimer et al., 2003).

The positions of a fingerprint are not extended pair by pair, which would be quadratic for a common
line. All are extended at once, in each way that makes a run, and those that still agree meet under
one key. Their runs overlap along a longer match and are united again at the end.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spindrift.llm.common.columns import evaluate_once, text_fingerprint
from spindrift.llm.common.spans import map_span_gaps, collect_spans_by_text, with_spans
from spindrift.storage.scratch import Workspace

_WHITE_SPACE = " \t\r\f\v"


def remove_repeated_lines(
    documents: DataFrame, min_lines: int = 3, min_chars: int = 200
) -> DataFrame:
    """Delete each run of min_lines lines, or of min_chars characters, that also stands earlier.

    Earlier means under a smaller doc_id, or further up in the same text. Shorter repeats, such as
    a heading or a closing brace, stay. Lines end at line feeds and are compared without the white
    space around them; blank lines are skipped, and go only from inside a deleted run.

    Returns every row with its shortened text, and with removed_lines: the deleted spans (start,
    end) of line numbers from 0. A column of that name is replaced, all others are kept. Null and
    empty texts stay as they are, and a text that loses every line becomes empty. Rows without a
    doc_id take no part. Repeated rows get the same result; differing texts under one doc_id count
    as earlier in the order of their hashes. An empty table stays empty.
    """
    if min_lines < 1 or min_chars < 1:
        raise ValueError("min_lines and min_chars must be positive")
    runs = _RunThreshold(min_lines, min_chars)
    with Workspace(documents.sparkSession) as work:
        fingerprints = evaluate_once(
            _hash_lines(), lambda lines: _winnow_lines(lines, runs)
        )
        positions = work.stage(
            documents.filter(F.col("doc_id").isNotNull()).select(
                "doc_id", text_fingerprint(), F.inline(fingerprints)
            )
        )
        recurring = work.stage(
            positions.groupBy("fingerprint").count().filter("count > 1")
        )
        # Fingerprints grow with the corpus, so no estimate of their size may get them broadcast.
        shared = positions.join(recurring.hint("merge"), "fingerprint", "left_semi")
        matches = work.stage(_expand_to_runs(shared, runs))
        found = work.result(collect_spans_by_text(_find_duplicate_spans(work, matches)))
    marked = with_spans(documents, found, "removed_lines")
    return marked.withColumn("text", _remove_line_spans(F.col("removed_lines")))


@dataclass(frozen=True)
class _RunThreshold:
    lines: int
    chars: int

    @property
    def reach(self) -> int:
        """How many lines an extension spans at most: enough for those of one match to overlap."""
        return max(self.lines, 2)

    def is_reached(self, lines: Column) -> Column:
        chars = F.aggregate(
            lines["chars"], F.lit(0), lambda total, chars: total + chars
        )
        return (F.size(lines) >= self.lines) | (chars >= self.chars)


def _hash_lines() -> Column:
    lines = F.transform(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(_WHITE_SPACE))
    )
    hashed = F.transform(
        lines,
        lambda line, number: F.struct(
            number.alias("number"),
            F.xxhash64(line).alias("hash"),
            F.length(line).alias("chars"),
        ),
    )
    return F.filter(hashed, lambda line: line["chars"] > 0)


def _winnow_lines(lines: Column, runs: _RunThreshold) -> Column:
    """The window minima, each with the lines around it and its own place among those."""

    def place_of_minimum(_: Column, index: Column) -> Column:
        sizes = F.sequence(F.lit(1), F.lit(runs.lines))
        stretches = F.transform(sizes, lambda size: F.slice(lines, index + 1, size))
        window = F.get(F.filter(stretches, lambda stretch: runs.is_reached(stretch)), 0)
        place = evaluate_once(
            window["hash"], lambda hashes: F.array_position(hashes, F.array_min(hashes))
        )
        return index + place.cast("int")

    def position(place: Column) -> Column:
        first = F.greatest(place - runs.reach + 1, F.lit(1))
        return F.struct(
            F.element_at(lines, place)["hash"].alias("fingerprint"),
            F.slice(lines, first, place + runs.reach - first).alias("around"),
            (place - first + 1).alias("place"),
        )

    minima = F.array_distinct(F.array_compact(F.transform(lines, place_of_minimum)))
    return F.transform(minima, position)


def _expand_to_runs(positions: DataFrame, runs: _RunThreshold) -> DataFrame:
    """Grow each position upwards and downwards into every run within reach."""
    first = F.col("first")
    last = F.col("last")
    run = F.col("run")
    furthest = F.least(first + runs.reach - 1, F.size("around"))
    return (
        positions.withColumn("first", F.explode(F.sequence(F.lit(1), "place")))
        .withColumn("last", F.explode(F.sequence("place", furthest)))
        .withColumn("run", F.slice("around", first, last - first + 1))
        .filter(runs.is_reached(run))
        .select(
            "doc_id",
            "version",
            "fingerprint",
            F.xxhash64(run["hash"], run["chars"]).alias("extension"),
            F.element_at(run, 1)["number"].alias("start"),
            (F.element_at(run, -1)["number"] + 1).alias("end"),
        )
    )


def _find_duplicate_spans(work: Workspace, matches: DataFrame) -> DataFrame:
    key = ["fingerprint", "extension"]
    position = F.struct("doc_id", "version", "start")
    earliest = work.stage(matches.groupBy(key).agg(F.min(position).alias("earliest")))
    later = matches.join(earliest.hint("merge"), key).filter(
        position > F.col("earliest")
    )
    return later.select("doc_id", "version", "start", "end")


def _remove_line_spans(spans: Column) -> Column:
    def rest(lines: Column) -> Column:
        kept = map_span_gaps(
            spans, F.size(lines), lambda at, size: F.slice(lines, at, size)
        )
        return F.array_join(F.flatten(kept), "\n")

    shortened = evaluate_once(F.split("text", "\n"), rest)
    return F.when(F.size(spans) > 0, shortened).otherwise(F.col("text"))
