"""Rule-based quality filtering using only built-in Spark functions.

Lines shared by many documents from the same host, such as menus, footers and cookie notices, are
removed as boilerplate. A document is rejected if it is mostly boilerplate, too short or too
repetitive. Near duplicates also share lines, so one document in each group retains them.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    explode,
    get,
    greatest,
    inline,
    isnull,
    least,
    length,
    lit,
    lower,
    octet_length,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from rinkhouse.functions.binding import let
from rinkhouse.llm.columns import (
    WORD_PATTERN,
    digest,
    evenly_spaced,
    make_struct,
    text_or_empty,
    total,
    with_struct_fields,
    join_salted_lookup,
    extract_words,
)
from rinkhouse.operators.joins import join_lookup, unique_column_name
from rinkhouse.sources.folders import materialize

REPEAT_NGRAM_SIZE = 5
SYMBOL_PATTERN = "[#*$%&|<>]"


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the quality rules.

    A line is removed if it appears in more than ``line_documents`` of a host's documents, and also
    in more than either ``line_share`` of them or ``line_ceiling``, which caps the threshold for
    large hosts. A document needs at least ``min_words`` words both before and after line removal.
    At most ``max_repeat_percent`` of its words may be in repeated n-grams, and at least
    ``min_kept_share`` of them must remain after removal.
    """

    line_documents: int = 4
    line_share: float = 0.01
    min_words: int = 10
    max_repeat_percent: int = 20
    min_kept_share: float = 0.5
    line_ceiling: int = 24


def apply_quality_rules(
    documents: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    host_col: str = "source",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add the `compute_text_statistics` fields and the rule results to every document.

    ``clean_text`` is the text without its boilerplate lines, and ``n_removed_lines`` and
    ``n_removed_words`` count what was removed. ``depleted`` is true if too few words remain, and
    ``base_failed`` if the original text was too short or repetitive. ``kept`` is true if neither
    flag is set.

    Lines are compared after lowercasing, normalising whitespace and replacing every number with 0;
    blank lines are never removed. Documents are deduplicated by text rather than id, so exact
    copies and duplicate rows count once and all get the same result. Null is a valid host. A null
    text fails like an empty one, and its ``clean_text`` is null.

    A frequent line is treated as body text of a near-duplicate group if most documents containing
    it would be depleted and, counting those as one, it appears in at most ``line_documents``. Such
    lines are retained in the most complete copy, provided that keeps it from being depleted.
    """
    text = text_or_empty(text_col)
    key = make_struct(host=xxhash64(host_col), text=digest(text))
    hashed_docs = documents.select(key.alias("key"), _hash_lines(text).alias("lines"))
    distinct_docs = hashed_docs.groupBy("key").agg(
        count("*").alias("count"), any_value("lines").alias("lines")
    )
    distinct_docs = distinct_docs.withColumn("words", total(col("lines.n_words")))
    distinct_docs = materialize(distinct_docs, "line-hashes")
    boilerplate = materialize(
        _find_boilerplate_lines(distinct_docs, thresholds), "boilerplate"
    )

    removed_col = unique_column_name("removed", documents)
    docs_with_stats = with_struct_fields(documents, compute_text_statistics(text))
    joined = join_salted_lookup(
        docs_with_stats, key, boilerplate, removed_col, col(id_col), distinct_docs
    )
    positions = col(removed_col)["places"]
    n_removed = coalesce(col(removed_col)["n_words"], lit(0))
    n_words = col("n_words")
    depleted = _has_too_few_words_left(n_words, n_removed, thresholds)
    repetitive = 100 * col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    base_failed = (n_words < thresholds.min_words) | repetitive
    clean_text = when(n_removed > 0, _remove_lines(text, positions)).otherwise(
        col(text_col)
    )
    result_columns = {
        "clean_text": clean_text,
        "n_removed_lines": when(n_removed > 0, size(positions))
        .otherwise(0)
        .cast("long"),
        "n_removed_words": n_removed,
        "base_failed": base_failed,
        "depleted": depleted,
        "kept": ~base_failed & ~depleted,
    }
    return joined.withColumns(result_columns).drop(removed_col)


def filter_by_rules(
    documents: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    host_col: str = "source",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return documents that pass `apply_quality_rules`, with the input columns and cleaned text."""
    packed = documents.select(
        struct("*").withField(text_col, lit("")), host_col, id_col, text_col
    )
    evaluated = apply_quality_rules(
        packed.toDF("document", "source", "doc_id", "text"), thresholds
    )
    cleaned = col("document").withField(text_col, col("clean_text"))
    return (
        evaluated.filter("kept").select(cleaned.alias("document")).select("document.*")
    )


def compute_text_statistics(text: Column) -> Column:
    """Compute a struct of five counts for a non-null text.

    The fields are ``n_words``; ``word_chars``, the code points in those words; ``n_symbols``;
    ``n_dup_lines``, the non-blank lines that duplicate an earlier line; and ``n_repeat_words``, the
    words covered by 5-grams that occur more than once.
    """

    def count_duplicates(values: Column) -> Column:
        return size(values) - size(array_distinct(values))

    def build_stats(words: Column) -> Column:
        lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        stats = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": length(text)
            - length(regexp_replace(text, f"{SYMBOL_PATTERN}+", "")),
            "n_dup_lines": let(lines, count_duplicates),
            "n_repeat_words": let(
                _build_ngrams(words),
                lambda ngrams: when(
                    count_duplicates(ngrams) > 0, _count_repeated_ngram_words(ngrams)
                ).otherwise(0),
            ),
        }
        return make_struct(
            **{name: value.cast("long") for name, value in stats.items()}
        )

    return let(extract_words(text), build_stats)


def _build_ngrams(words: Column) -> Column:
    """Return all `REPEAT_NGRAM_SIZE`-word n-grams as strings, or null if there are none."""
    last_start = size(words) - REPEAT_NGRAM_SIZE
    return transform(
        when(last_start >= 0, sequence(lit(0), last_start)),
        lambda start: concat_ws(
            " ", *(words[start + offset] for offset in range(REPEAT_NGRAM_SIZE))
        ),
    )


def _count_repeated_ngram_words(ngrams: Column) -> Column:
    """Count the words covered by repeated n-grams. Sorting makes duplicate n-grams adjacent."""

    def find_duplicate_positions(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_ngram, next_ngram = (
                get(sorted_ngrams, i + offset)["window"] for offset in (-1, 1)
            )
            return entry["window"].eqNullSafe(prev_ngram) | entry["window"].eqNullSafe(
                next_ngram
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["place"])

    def count_non_overlapping_words(positions: Column) -> Column:
        return transform(
            positions,
            lambda position, i: least(
                get(positions, i + 1) - position, lit(REPEAT_NGRAM_SIZE)
            ),
        )

    indexed_ngrams = transform(
        ngrams, lambda ngram, i: make_struct(window=ngram, place=i)
    )
    return total(
        let(
            let(sort_array(indexed_ngrams), find_duplicate_positions),
            count_non_overlapping_words,
        )
    )


def _hash_lines(text: Column) -> Column:
    """Return index (``place``), hash (``line``) and ``n_words`` per normalised, non-blank line."""

    def build_entry(line: Column, position: Column) -> Column:
        n_spaces = octet_length(line) - octet_length(replace(line, lit(" ")))
        return when(
            line != "",
            make_struct(place=position, line=xxhash64(line), n_words=n_spaces + 1),
        )

    lines = split(regexp_replace(lower(text), "[0-9]+", "0"), "\n")
    return array_compact(transform(transform(lines, evenly_spaced), build_entry))


def _has_too_few_words_left(
    n_words: Column, n_removed: Column, thresholds: QualityThresholds
) -> Column:
    min_remaining = greatest(
        lit(thresholds.min_words), thresholds.min_kept_share * n_words
    )
    return (n_removed > 0) & (n_words - n_removed < min_remaining)


def _find_boilerplate_lines(
    distinct_docs: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    """Return the indices (``places``) and total ``n_words`` of the lines to remove per document.

    Only documents that contain frequent lines are included.
    """
    lines = distinct_docs.select("key", "key.host", "words", inline("lines"))
    frequent_lines = materialize(
        _find_frequent_lines(distinct_docs, thresholds), "frequent-lines"
    )
    candidates = (
        join_lookup(
            lines,
            frequent_lines,
            ["host", "line"],
            "left_semi",
            key_counts=frequent_lines,
        )
        .groupBy("key", "words")
        .agg(
            collect_list(struct("place", "line", "n_words")).alias("lines"),
            F.sum("n_words").alias("lost"),
        )
    )
    candidates = materialize(candidates, "losses")
    positions = col("lines.place")
    n_non_body_words = col("lost") - col("body_words")
    keep_body = ~_has_too_few_words_left(col("words"), n_non_body_words, thresholds)
    return candidates.join(
        _find_near_duplicate_bodies(candidates, thresholds), "key", "left"
    ).select(
        "key",
        when(keep_body, array_except(positions, "body_places"))
        .otherwise(positions)
        .alias("places"),
        when(keep_body, n_non_body_words).otherwise(col("lost")).alias("n_words"),
    )


def _find_frequent_lines(
    distinct_docs: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    """Return each ``host`` and ``line`` over the frequency threshold and its document ``count``."""
    distinct_lines = explode(array_distinct("lines.line")).alias("line")
    line_counts = (
        distinct_docs.select("key.host", distinct_lines)
        .groupBy("host", "line")
        .agg(count("*").alias("documents"))
        .filter(col("documents") > thresholds.line_documents)
    )
    host_counts = materialize(distinct_docs.groupBy("key.host").count(), "hosts")
    host_threshold = least(
        thresholds.line_share * col("count"), lit(thresholds.line_ceiling)
    )
    return (
        join_lookup(line_counts, host_counts, "host", key_counts=host_counts)
        .filter(col("documents") > host_threshold)
        .select("host", "line", col("documents").alias("count"))
    )


def _find_near_duplicate_bodies(
    candidates: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    """Return the ``body_places`` and ``body_words`` of each near-duplicate group's representative.

    Depleted documents are ranked the same way for every line, so all of a group's lines are
    assigned to the same document.
    """
    distinct_lines = array_distinct("lines.line")
    rank = make_struct(
        lacking=-size(distinct_lines), words=col("words"), key=col("key")
    )
    depleted = _has_too_few_words_left(col("words"), col("lost"), thresholds)
    representatives = (
        with_struct_fields(candidates, make_struct(rank=when(depleted, rank)))
        .select("key.host", "rank", explode(distinct_lines).alias("line"))
        .groupBy("host", "line")
        .agg(
            F.min("rank").alias("best"),
            count("rank").alias("depleted"),
            count_if(isnull("rank")).alias("others"),
        )
        .filter(col("others") < least("depleted", lit(thresholds.line_documents)))
        .select("best.key", "line")
    )
    return (
        candidates.filter(depleted)
        .select("key", inline("lines"))
        .join(representatives, ["key", "line"], "left_semi")
        .groupBy("key")
        .agg(
            collect_list("place").alias("body_places"),
            F.sum("n_words").alias("body_words"),
        )
    )


def _remove_lines(text: Column, positions: Column) -> Column:
    def select_remaining(lines: Column) -> Column:
        remaining_positions = array_except(sequence(lit(0), size(lines) - 1), positions)
        return transform(remaining_positions, lambda position: lines[position])

    return array_join(let(split(text, "\n"), select_remaining), "\n")
