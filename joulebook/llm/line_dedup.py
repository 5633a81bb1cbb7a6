"""Line-level deduplication: remove runs of lines that occur earlier in the corpus, using a suffix array of line IDs.

A repeated run cannot contain a unique line, so only contiguous sequences of repeated lines are added to the
suffix array. The texts are scanned twice and shuffled at most once, for the join with the runs to remove.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    monotonically_increasing_id,
    row_number,
    sort_array,
    struct,
    when,
)

from joulebook.functions.expressions import exprs
from joulebook.llm.corpus import (
    WORD_PATTERN,
    get_column_refs,
    deduplicate_by_id,
    read_corpus,
    make_unique_column_name,
)
from joulebook.llm.suffix_array import find_longest_previous_matches
from joulebook.operators.joins import find_hot_keys, salted_join
from joulebook.sources.scratch import checkpoint_rows

_DIGEST_COLUMNS = ["digest_high", "digest_low"]


def find_repeated_runs(docs: DataFrame, min_chars: int = 0) -> DataFrame:
    """Return the maximal runs of lines that also start at an earlier position, as `doc_id`, `first_line`, `n_lines`.

    Lines are split on line feeds, indexed from 0 and compared by a 128-bit hash. Positions are ordered by `doc_id`
    and line, so a run may match earlier lines of the same document. By default, every run containing a word is
    returned, however short; runs of only blank lines are treated as formatting and skipped. Set `min_chars` to also
    skip runs whose non-blank lines total fewer characters. Runs that match different positions may overlap.
    Document IDs must be unique.
    """
    # Blank lines count as zero characters, so a minimum of 1 ensures that each run contains a word.
    min_chars = max(min_chars, 1)
    matches = find_longest_previous_matches(
        _build_candidate_sequences(_find_repeated_lines(docs), min_chars)
    )
    line_struct = struct("position", "match", "chars", "chars_through")
    lines_by_doc = matches.groupBy("doc_id").agg(
        sort_array(collect_list(line_struct)).alias("lines")
    )
    # Every line in a run also starts a match of its own, so the run's lines are contiguous in this array.
    meets_min_chars = f"lines[i + line.match - 1].chars_through - line.chars_through + line.chars >= {min_chars}"
    is_maximal = "i = 0 OR lines[i - 1].position + lines[i - 1].match < line.position + line.match"
    runs = lines_by_doc.selectExpr(
        "doc_id",
        f"inline(filter(lines, (line, i) -> {meets_min_chars} AND ({is_maximal})))",
    )
    return runs.selectExpr("doc_id", "position AS first_line", "match AS n_lines")


def dedup_lines(
    docs: DataFrame, min_chars: int = 0, count_column: str = "removed_lines"
) -> DataFrame:
    """Remove the runs found by `find_repeated_runs` and add each document's removed line count as `count_column`.

    The first occurrence of every line is kept. A later duplicate of a whole document becomes an empty string, and
    null and blank texts are unchanged. Texts of any length are processed in full. Rows with a null ID are dropped,
    and duplicate IDs count once (see `deduplicate_by_id`). Other columns pass through, except that `n_chars` is
    recomputed for modified texts and `count_column` is overwritten. Empty input produces an empty result.
    """
    docs = deduplicate_by_id(docs)
    edits_col = make_unique_column_name(docs, "cuts")
    # Sorting runs by start also sorts them by end, so the retained lines are the gaps between runs plus the tail.
    gap_start = "if(i = 0, 0, runs[i - 1].stop)"
    gaps = f"transform(runs, (run, i) -> struct({gap_start} AS start, greatest(run.start - {gap_start}, 0) AS size))"
    edits = (
        find_repeated_runs(docs, min_chars)
        .groupBy("doc_id")
        .agg(
            expr(
                "sort_array(collect_list(struct(first_line AS start, first_line + n_lines AS stop))) AS runs"
            )
        )
        .selectExpr(
            "doc_id",
            f"struct({gaps} AS gaps, element_at(runs, -1).stop AS tail) AS {edits_col}",
        )
    )
    retained_lines = (
        f"concat(flatten(transform({edits_col}.gaps, gap -> slice(lines, gap.start + 1, gap.size))), "
        f"slice(lines, {edits_col}.tail + 1, size(lines)))"
    )
    deduped_text = expr(
        rf"transform(array(split(text, '\n')), lines -> array_join({retained_lines}, '\n'))[0]"
    )
    removed_count = expr(
        f"coalesce(aggregate({edits_col}.gaps, {edits_col}.tail, (lost, gap) -> lost - gap.size), 0)"
    )
    has_edits = col(edits_col).isNotNull()
    # Use a shuffle hash join with the edits as the build side to avoid sorting the texts.
    result = docs.join(edits.hint("shuffle_hash"), "doc_id", "left").select(
        *get_column_refs(docs), edits_col
    )
    result = result.withColumn(
        "text", when(has_edits, deduped_text).otherwise(col("text"))
    )
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        result = result.withColumn(
            "n_chars", when(has_edits, length).otherwise(col("n_chars"))
        )
    return result.withColumn(count_column, removed_count).drop(edits_col)


def drop_repeated_lines(docs: DataFrame, min_chars: int = 0) -> DataFrame:
    """Apply `dedup_lines`, keeping only the input columns and dropping documents whose words were all removed."""
    count_column = make_unique_column_name(docs, "removed_lines")
    result = dedup_lines(docs, min_chars, count_column)
    return result.filter(
        (col(count_column) == 0) | col("text").rlike(WORD_PATTERN)
    ).drop(count_column)


def _find_repeated_lines(docs: DataFrame) -> DataFrame:
    """Return every occurrence of each repeated line, with its `position`, `chars` and line ID (`name`)."""
    lines = checkpoint_rows(
        docs.selectExpr(
            "doc_id", r"posexplode(split(text, '\n')) AS (position, line)"
        ).selectExpr(
            "doc_id",
            "position",
            f"if(line RLIKE r'{WORD_PATTERN}', length(line), 0) AS chars",
            *(
                f"xxhash64({seed}, line) AS {digest_col}"
                for seed, digest_col in enumerate(_DIGEST_COLUMNS)
            ),
        )
    )
    repeated_digests = lines.groupBy(*_DIGEST_COLUMNS).count().filter("count > 1")
    line_ids = checkpoint_rows(
        repeated_digests.withColumn("name", monotonically_increasing_id())
    )
    joined = salted_join(
        line_ids,
        lines,
        _DIGEST_COLUMNS,
        ["doc_id", "position"],
        hot=find_hot_keys(line_ids, _DIGEST_COLUMNS),
    )
    return joined.select("doc_id", "position", "chars", "name")


def _build_candidate_sequences(lines: DataFrame, min_chars: int) -> DataFrame:
    """Group consecutive lines into suffix array input sequences, dropping those with fewer than `min_chars` characters."""
    running_window = (
        Window.partitionBy("doc_id")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sequenced = lines.withColumns(
        {
            "stretch": col("position") - row_number().over(running_window),
            "chars_through": F.sum("chars").over(running_window),
        }
    )
    sequence_window = "OVER (PARTITION BY doc_id, stretch)"
    sequence_stats = exprs(
        f"max(position) {sequence_window} - position + 1 AS remaining",
        f"int(count(*) {sequence_window}) AS sequence_length",
        f"sum(chars) {sequence_window} AS stretch_chars",
    )
    candidates = sequenced.select("*", *sequence_stats).filter(
        f"stretch_chars >= {min_chars}"
    )
    return checkpoint_rows(candidates.drop("stretch", "stretch_chars"))


def run_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated runs of lines from the corpus and report the number of lines removed per document."""
    return dedup_lines(read_corpus(spark, data_dir))
