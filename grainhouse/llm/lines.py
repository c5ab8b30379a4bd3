"""Line deduplication by winnowing (Schleimer, Wilkerson and Aiken, 2003), in built-in functions only.

1. Of every window of two line hashes, the least is selected as a fingerprint. Equal windows
   select the same line, so every repeated run is guaranteed to hold a shared fingerprint.
2. The positions of fingerprints are joined to those that are selected more than once.
3. Each such match is extended by the lines before and after it, to every window that selected it.
   Matches that extend alike meet in one group, so a line in a billion documents makes no pairs.
4. A line that repeats alone fills no window, so every line is also grouped with its own copies.
5. All but the earliest of a group are deleted. Their overlapping windows add up to the whole run.

Only hashes and positions take part in these steps; the texts are joined once, at the end.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grainhouse.llm.documents import (
    DOCUMENT_KEY,
    select_keyed_texts,
    rewrite_texts,
    text,
    join_findings,
)
from grainhouse.operators.joins import lookup_join
from grainhouse.sources.scratch import materialise, materialised

WINDOW = 2

_HAS_WORD = r"line RLIKE '[^ \\x09-\\x0D]'"


def dedup_lines(documents: DataFrame, min_run: int | None = None) -> DataFrame:
    """The documents without their :func:`repeated_lines`. None is dropped, even if nothing is left of it."""
    return rewrite_texts(
        documents, find_duplicate_lines(documents, min_run), _remove_lines
    )


def build_line_dedup_report(
    documents: DataFrame, min_run: int | None = None
) -> DataFrame:
    """Per document: ``doc_id``, ``n_lines`` before, ``n_removed``, the ``removed`` runs and the ``text`` left."""
    joined, name = join_findings(
        documents.select("doc_id", text()), find_duplicate_lines(documents, min_run)
    )
    findings = F.col(name)
    runs = F.coalesce(findings["runs"], F.array())
    return joined.select(
        "doc_id",
        F.when(F.col("text") == "", 0)
        .otherwise(F.size(F.split("text", "\n")))
        .cast("long")
        .alias("n_lines"),
        F.aggregate(
            runs, F.lit(0).cast("long"), lambda n, run: n + run["stop"] - run["start"]
        ).alias("n_removed"),
        runs.alias("removed"),
        F.when(findings.isNull(), F.col("text"))
        .otherwise(_remove_lines(findings))
        .alias("text"),
    )


def find_duplicate_lines(documents: DataFrame, min_run: int | None = None) -> DataFrame:
    """Find every line, and every run of lines, that has occurred before.

    Lines end at line feeds and are compared exactly, by their hashes. A line without a word
    neither counts nor breaks a run, and goes only if it lies within one. *Before* means in a document
    with a smaller id, or further up in the same one; a null id is the smallest, and texts that share
    an id go by their hashes. Rows that are equal in id and text stand at the same place, so neither
    is before the other. Runs are judged on the input, not on what is left of it.

    Args:
        min_run: If given, only runs of so many lines or more are found, with a window of that size.

    Returns:
        For each document that has any: its ``KEY`` and ``runs``, ascending ranges of line numbers
        from ``start``, counted from 0, up to ``stop``.
    """
    if min_run is not None and min_run < 1:
        raise ValueError("min_run must be at least 1.")
    texts = select_keyed_texts(documents)
    window = min_run or WINDOW
    with materialised(_winnow_fingerprints(texts, window)) as selected:
        shared = (
            selected.groupBy("fingerprint")
            .count()
            .filter("count > 1")
            .select("fingerprint")
        )
        with materialised(shared) as shared:
            windows = _extend_matches(
                lookup_join(selected, shared, ["fingerprint"], "left_semi"), window
            )
            if min_run is None:
                windows = windows.unionByName(_single_line_windows(texts))
            with materialised(windows) as windows, materialised(
                _find_first_occurrences(windows)
            ) as earliest:
                later = lookup_join(windows, earliest, ["lines"], "inner").filter(
                    _position_struct() != F.col("earliest")
                )
                return materialise(_merge_windows_into_runs(later))


def _winnow_fingerprints(documents: DataFrame, window: int) -> DataFrame:
    """One row for each selected line, with the hashes and numbers of the lines in the windows that selected it.

    The first of equal minima is selected, so the windows that select one line follow each other.
    """
    hashed = rf"""
        filter(
            transform(
                split(text, '\n'),
                (line, number) -> if({_HAS_WORD}, struct(xxhash64(line) AS hash, number), NULL)
            ),
            line -> line IS NOT NULL
        )
    """
    # A field is taken from a slice, never the other way round: that would copy all lines for each window.
    chosen = f"""
        transform(
            transform(sequence(1, size(lines) - {window - 1}), start -> slice(lines, start, {window}).hash),
            (hashes, start) -> start + int(array_position(hashes, array_min(hashes))) - 1
        )
    """
    span = f"size(filter(slice(chosen, start + 1, {window}), other -> other = place)) + {window - 1}"
    selections = f"""
        transform(chosen, (place, start) -> if(get(chosen, start - 1) <=> place, NULL, struct(
            lines[place].hash AS fingerprint, slice(lines, start + 1, {span}) AS around
        )))
    """
    return (
        documents.selectExpr(*DOCUMENT_KEY, f"{hashed} AS lines")
        .withColumn("chosen", F.expr(f"if(size(lines) >= {window}, {chosen}, array())"))
        .selectExpr(*DOCUMENT_KEY, f"inline(array_compact({selections}))")
        .selectExpr(
            *DOCUMENT_KEY,
            "fingerprint",
            "around.hash AS hashes",
            "around.number AS numbers",
        )
    )


def _extend_matches(matches: DataFrame, window: int) -> DataFrame:
    """Each way to extend a match to the left and right until it fills a window that selected it."""
    return matches.selectExpr(
        "*", f"explode(sequence(0, size(hashes) - {window})) AS shift"
    ).selectExpr(
        *DOCUMENT_KEY,
        f"slice(hashes, shift + 1, {window}) AS lines",
        "numbers[shift] AS start",
        f"numbers[shift + {window - 1}] + 1 AS stop",
    )


def _single_line_windows(documents: DataFrame) -> DataFrame:
    """Each line with a word as a window of its own. It gets two hashes, as one would collide among billions."""
    return (
        documents.select(
            *DOCUMENT_KEY, F.posexplode(F.split("text", "\n")).alias("start", "line")
        )
        .filter(_HAS_WORD)
        .selectExpr(
            *DOCUMENT_KEY,
            "array(xxhash64(1, line), xxhash64(2, line)) AS lines",
            "start",
            "start + 1 AS stop",
        )
    )


def _position_struct() -> Column:
    return F.struct(*DOCUMENT_KEY, "start")


def _find_first_occurrences(windows: DataFrame) -> DataFrame:
    """Where each window that occurs more than once does so first."""
    grouped = windows.groupBy(F.xxhash64("lines").alias("sort_prefix"), "lines")
    return grouped.agg(
        F.min(_position_struct()).alias("earliest"), F.count("*").alias("n")
    ).filter("n > 1")["lines", "earliest"]


def _merge_windows_into_runs(windows: DataFrame) -> DataFrame:
    """No window lies strictly within another, so once sorted their stops ascend, and a gap between two ends a run."""
    return (
        windows.groupBy(*DOCUMENT_KEY)
        .agg(F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("windows"))
        .selectExpr(
            *DOCUMENT_KEY,
            """zip_with(
                filter(windows, (this, at) -> at = 0 OR windows[at - 1].stop < this.start),
                filter(windows, (this, at) -> at = size(windows) - 1 OR this.stop < windows[at + 1].start),
                (opening, closing) -> struct(opening.start AS start, closing.stop AS stop)
            ) AS runs""",
        )
    )


def _remove_lines(findings: Column) -> Column:
    """The text without the runs. Its lines are wrapped in an array of one, so that it is split only once."""
    starts = findings["runs"]["start"]
    stops = findings["runs"]["stop"]

    def gaps(lines: Column) -> Column:
        begins = F.array_prepend(stops, 0)
        ends = F.array_append(starts, F.size(lines))
        return F.flatten(
            F.zip_with(
                begins, ends, lambda begin, end: F.slice(lines, begin + 1, end - begin)
            )
        )

    return F.array_join(F.transform(F.array(F.split("text", "\n")), gaps)[0], "\n")
