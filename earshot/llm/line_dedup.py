"""Corpus-wide deduplication of runs of lines, using winnowing over line hashes.

A window is ``min_lines`` consecutive lines, or fewer if they total at least ``min_bytes``. Its
fingerprint is its minimum line hash. Identical windows select the same line, so every duplicate run
shares a fingerprint with its first occurrence, although only about two in ``min_lines + 1`` short
lines are fingerprints. Lines shared by many documents are detected separately by counting all
lines. Only built-in Spark functions are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.llm.joins import salted_join
from earshot.sources.staging import stage, staging_scope

_POSITION_COLUMNS = ("doc_id", "version", "at")


def delete_repeated_lines(
    documents: DataFrame,
    *,
    min_lines: int = 3,
    min_bytes: int = 200,
    min_documents: int | None = None,
) -> DataFrame:
    """Remove from each ``text`` every long run of lines that occurred earlier in the corpus.

    A run is long if it has at least ``min_lines`` lines or ``min_bytes`` bytes, so even a single
    duplicate paragraph is removed. If ``min_documents`` is set, a line found in at least that many
    documents is treated as boilerplate, and its later occurrences are removed regardless of length.

    Occurrences are ordered by ``doc_id``, then by line number. Runs are detected on the original
    input, and the first occurrence of any line is always kept. Lines are split on line feeds and
    compared by 64-bit hash after trimming spaces, tabs and carriage returns. Blank lines neither
    count towards a run nor interrupt it, and are removed only when inside one.

    Returns every input row with all its columns, the updated ``text`` and ``n_lines_removed``,
    which replaces any input column of that name. A text with no duplicate runs is unchanged, so
    null stays null; a fully duplicated text becomes empty. Duplicate rows count as the same
    document and get the same result. Different texts with the same id are ordered by hash, and null
    ids sort first. Empty input gives an empty result.
    """
    if min(min_lines, min_bytes) < 1:
        raise ValueError("min_lines and min_bytes must be at least 1")
    if min_documents is not None and min_documents < 1:
        raise ValueError("min_documents must be at least 1")
    with staging_scope() as scope:
        hashed = _line_hashes(documents)
        positions = stage(_fingerprints(hashed, min_lines, min_bytes))
        duplicates = stage(
            positions.groupBy("fingerprint").count().filter("count > 1").drop("count")
        )
        matches = salted_join(
            positions, duplicates, "fingerprint", _POSITION_COLUMNS, "semi"
        )
        windows = _extend_matches(
            _with_context_lines(matches, hashed, min_lines), min_lines, min_bytes
        )
        if min_documents is not None:
            windows = windows.unionByName(_common_lines(hashed, min_documents))
        runs = scope.keep(stage(_find_duplicate_runs(stage(windows))))
    return _remove_line_runs(documents, runs)


def _line_hashes(documents: DataFrame) -> DataFrame:
    """Return ``hashes``, 1-based ``numbers`` and ``sizes`` for each document's non-blank lines."""
    trimmed = r"transform(split(text, '\n'), line -> btrim(line, ' \t\r'))"
    line_struct = "named_struct('hash', xxhash64(line), 'number', i + 1, 'size', octet_length(line))"
    lines = f"filter(transform({trimmed}, (line, i) -> {line_struct}), line -> line.size > 0)"
    rows = documents.selectExpr(
        "doc_id", "xxhash64(text) AS version", f"{lines} AS lines"
    )
    # Primitive arrays are much smaller to shuffle than an array of structs. Stage them so that
    # Spark does not re-extract them from the structs for every window.
    arrays = "lines.hash AS hashes", "lines.number AS numbers", "lines.size AS sizes"
    return stage(rows.selectExpr("doc_id", "version", *arrays))


def _windows_sql(min_lines: int, min_bytes: int) -> str:
    """Build SQL for the 1-based ``start`` and line count ``n`` of each window over ``sizes``."""
    n_bytes = "aggregate(slice(sizes, start, n), 0L, (total, size) -> total + size)"
    lengths = f"""filter(
        sequence(1, least({min_lines}, size(sizes) - start + 1)),
        n -> n = {min_lines} OR {n_bytes} >= {min_bytes})"""
    return f"""flatten(transform(
        sequence(1, size(sizes)),
        start -> transform({lengths}, n -> named_struct('start', start, 'n', n))))"""


def _fingerprints(hashed: DataFrame, min_lines: int, min_bytes: int) -> DataFrame:
    """Return one row per line whose hash is the leftmost minimum of a window."""
    hashes = "slice(hashes, window.start, window.n)"
    minima = f"""array_distinct(transform(
        {_windows_sql(min_lines, min_bytes)},
        window -> window.start - 1 + int(array_position({hashes}, array_min({hashes})))))"""
    position = "named_struct('at', at, 'fingerprint', element_at(hashes, at))"
    non_empty = hashed.filter("size(hashes) > 0")
    return _explode_positions(
        non_empty, f"transform({minima}, at -> {position})"
    ).dropna(subset="at")


def _with_context_lines(
    matches: DataFrame, hashed: DataFrame, min_lines: int
) -> DataFrame:
    """Attach each match's surrounding lines, which were left out of the fingerprint join."""
    matched = matches.groupBy("doc_id", "version").agg(F.collect_set("at"))
    matched = matched.toDF("matched_id", "matched_version", "matched").hint("merge")
    joined = hashed.join(
        matched, F.expr("doc_id <=> matched_id AND version = matched_version")
    )
    slice_args = (
        f"greatest(at - {min_lines - 1}, 1), least(at, {min_lines}) + {min_lines - 1}"
    )
    position = f"""named_struct(
        'fingerprint', element_at(hashes, at),
        'hashes', slice(hashes, {slice_args}),
        'numbers', slice(numbers, {slice_args}),
        'sizes', slice(sizes, {slice_args}))"""
    return _explode_positions(joined, f"transform(matched, at -> {position})")


def _explode_positions(documents: DataFrame, positions_sql: str) -> DataFrame:
    """Evaluate ``positions_sql`` once per document and explode it into one row per position."""
    selected = documents.selectExpr(
        "doc_id", "version", f"{positions_sql} AS positions"
    )
    return selected.selectExpr("doc_id", "version", "inline_outer(positions)")


def _extend_matches(matches: DataFrame, min_lines: int, min_bytes: int) -> DataFrame:
    """Extend each match left and right into every window that selected it as the fingerprint.

    Two windows match if and only if their ``extent`` hashes are equal, so they can be grouped by
    ``extent`` instead of comparing the occurrences of a common line pairwise.
    """
    return (
        matches.selectExpr("*", f"inline_outer({_windows_sql(min_lines, min_bytes)})")
        .filter("array_min(slice(hashes, start, n)) = fingerprint")
        .selectExpr(
            "doc_id",
            "version",
            "element_at(numbers, start) AS at",
            "element_at(numbers, start + n - 1) AS last",
            "xxhash64(slice(hashes, start, n)) AS extent",
        )
    )


def _common_lines(hashed: DataFrame, min_documents: int) -> DataFrame:
    """Return a one-line window per occurrence of a line in at least ``min_documents`` documents."""
    distinct_docs = hashed.select("doc_id", "version", "hashes").distinct()
    counts = (
        distinct_docs.selectExpr("explode(array_distinct(hashes)) AS extent")
        .groupBy("extent")
        .count()
    )
    common = stage(counts.filter(f"count >= {min_documents}").drop("count"))
    window = "named_struct('at', at, 'last', at, 'extent', extent)"
    lines = _explode_positions(
        hashed, f"zip_with(numbers, hashes, (at, extent) -> {window})"
    )
    return salted_join(lines, common, "extent", _POSITION_COLUMNS, "semi")


def _find_duplicate_runs(windows: DataFrame) -> DataFrame:
    """Return, per document, the first and last line of each window that duplicates an earlier one.

    Overlapping windows together cover the entire duplicate run, regardless of its length.
    """
    position = F.struct(*_POSITION_COLUMNS)
    extent_stats = windows.groupBy("extent").agg(
        F.min(position).alias("first"), F.expr("count(*) AS n")
    )
    first_seen = stage(extent_stats.filter("n > 1").drop("n"))
    duplicates = salted_join(windows, first_seen, "extent", _POSITION_COLUMNS).filter(
        position != F.col("first")
    )
    runs = F.expr("sort_array(collect_set(struct(at, last))) AS runs")
    return duplicates.groupBy("doc_id", "version").agg(runs)


def _remove_line_runs(documents: DataFrame, runs: DataFrame) -> DataFrame:
    # Pack the input columns into a struct to avoid name collisions with intermediate columns.
    rows = documents.drop("n_lines_removed").select(F.struct("*").alias("row"))
    join_condition = F.expr("row.doc_id <=> doc_id AND xxhash64(row.text) = version")
    # Avoid a broadcast: the run lists grow with the corpus and Spark underestimates their size.
    joined = rows.join(runs.hint("merge"), join_condition, "left").selectExpr(
        "row", "runs", r"if(runs IS NULL, NULL, split(row.text, '\n')) AS lines"
    )
    # A common line may be nested in a longer run, so gaps between runs are not always safe to keep.
    removed_lines_sql = "flatten(transform(runs, run -> sequence(run.at, run.last)))"
    retained_lines_sql = f"""transform(
        array_except(sequence(1, array_size(lines)), {removed_lines_sql}), at -> element_at(lines, at))"""
    filtered = joined.selectExpr(
        "row", "array_size(lines) AS n_lines", f"{retained_lines_sql} AS kept"
    )
    text = F.expr(r"coalesce(array_join(kept, '\n'), row.text)")
    n_removed = F.expr(
        "bigint(coalesce(n_lines - array_size(kept), 0)) AS n_lines_removed"
    )
    rewritten = filtered.select(
        F.col("row").withField("text", text).alias("row"), n_removed
    )
    return rewritten.select("row.*", "n_lines_removed")
