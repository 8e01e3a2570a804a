"""Detect benchmark contamination in a corpus, including items with substituted numbers, names or units.

A template is a text's tokens with each number, name or unit (a slot) replaced by a typed placeholder.
Every document window is hashed twice, as lowercased words and as a template, and joined to the benchmark
windows. Each hash match aligns the full item with the document for a token-by-token comparison.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwright.llm.frames import (
    document_key,
    wrap_with_key,
    let,
    lookup_join,
    unwrap_with_results,
)
from lendwright.operators.lineage import MeasuredCheckpoint, checkpoint, measure

# Symbols and words treated as units, and spelled-out numbers treated the same as digits.
UNIT_SIGNS = "%°$€£¥"
UNITS = """
    mm cm km millimeters centimeters meter meters metre metres kilometer kilometers kilometre kilometres
    inch inches foot feet yard yards mile miles mph mg kg gram grams kilogram kilograms ton tons tonnes
    oz ounce ounces lb lbs pound pounds ml liter liters litre litres gallon gallons cup cups
    seconds minute minutes hour hours day days week weeks month months year years
    cent cents dollar dollars euro euros yen percent degree degrees
""".split()
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million
""".split()
TOKEN_PATTERN = rf"[\p{{L}}\p{{M}}]+|[0-9]+(?:[.,][0-9]+)*+|[{UNIT_SIGNS}]"

WINDOW = 10
# Minimum number of fixed (non-placeholder) tokens for a window to be specific enough to identify an item.
MIN_FIXED_TOKENS = 5
# Stride, in tokens, of the overlapping segments that windows are taken from. Segmenting keeps rows small.
STRETCH = 256


def mark_contamination(
    docs_df: DataFrame, benchmark_df: DataFrame, window_size: int = WINDOW
) -> DataFrame:
    """Add ``contaminated``, the matched ``item_ids``, and the maximum ``matched_tokens`` and ``changed_slots``.

    A document is contaminated if it contains ``window_size`` consecutive tokens of an item verbatim,
    ignoring case, whitespace and punctuation, or if it matches the item's template for that many tokens
    with consistent substitutions: each item value has one replacement, and distinct names stay
    distinct. Items shorter than the window must match in full, and items with fewer than five
    tokens are skipped. A window shared by several items counts for each of them.
    A template match must cover five fixed words, even if that spans more than one window, so items
    with fewer fixed words only match verbatim.

    Null and empty texts never match. An item with a null ``item_id`` flags the document but is omitted
    from ``item_ids``. Duplicate rows and null ids do not affect a document's result.
    """
    matches_df = (
        _find_matches(docs_df, benchmark_df, window_size)
        .groupBy("key")
        .agg(
            F.expr("sort_array(collect_set(item.id)) as item_ids"),
            F.expr("max(matched_tokens) as matched_tokens"),
            F.expr("max(changed_slots) as changed_slots"),
        )
    )
    return unwrap_with_results(
        lookup_join(wrap_with_key(docs_df), matches_df, ["key"], "left"),
        contaminated=F.isnotnull("matched_tokens"),
        item_ids=F.expr("coalesce(item_ids, array())"),
        matched_tokens=F.expr("coalesce(matched_tokens, 0)"),
        changed_slots=F.expr("coalesce(changed_slots, 0)"),
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, window_size: int = WINDOW
) -> DataFrame:
    """Drop the rows that ``mark_contamination`` would flag, returning only the input columns."""
    contaminated_keys_df = (
        _find_matches(docs_df, benchmark_df, window_size).select("key").distinct()
    )
    return unwrap_with_results(
        lookup_join(wrap_with_key(docs_df), contaminated_keys_df, ["key"], "left_anti")
    )


def tokenize(text: Column) -> Column:
    """Split text into words, numbers and unit symbols."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKEN_PATTERN), 0)


def template_token(token: Column, lowered: Column) -> Column:
    """Return a placeholder for a number, unit or name (any word with an uppercase letter), otherwise the token."""
    return (
        F.when(lowered.isin(*UNITS, *UNIT_SIGNS), "<unit>")
        .when((token < "A") | lowered.isin(*NUMBER_WORDS), "<number>")
        .when(token != lowered, "<name>")
        .otherwise(token)
    )


def _find_matches(
    docs_df: DataFrame, benchmark_df: DataFrame, window_size: int
) -> DataFrame:
    """Return one row per occurrence of a benchmark item in a document."""
    if window_size < MIN_FIXED_TOKENS:
        raise ValueError(f"window must be at least {MIN_FIXED_TOKENS}")
    texts_df = docs_df.select(document_key().alias("key"), "text")
    items = benchmark_df.select(
        document_key("item_id").alias("item"), tokenize(F.col("text")).alias("tokens")
    ).distinct()
    items = measure(items.filter(F.size("tokens") >= MIN_FIXED_TOKENS))
    item_windows = _hash_item_windows(items.rows, window_size)

    hits_df = lookup_join(
        _hash_document_windows(
            texts_df, item_windows["sizes"] or [window_size], window_size
        ),
        item_windows,
        ["hash"],
    )
    alignment_expr = F.expr(
        "struct(item, position - item_position as start, item_length)"
    )
    alignments_df = hits_df.groupBy("key").agg(
        F.collect_set(alignment_expr).alias("alignments")
    )

    def extract_excerpts(doc_tokens: Column) -> Column:
        def extract_excerpt(alignment: Column) -> Column:
            positions = F.sequence(
                alignment["start"], alignment["start"] + alignment["item_length"] - 1
            )
            return F.struct(
                alignment["item"].alias("item"),
                F.transform(positions, lambda i: F.get(doc_tokens, i)).alias("found"),
            )

        return F.transform("alignments", extract_excerpt)

    excerpts_df = lookup_join(texts_df, alignments_df, ["key"]).select(
        "key", F.inline(let(tokenize(F.col("text")), extract_excerpts))
    )
    # Checkpoint before filtering, or Spark would re-evaluate the comparison for each reference in the predicate.
    compared_df = checkpoint(
        _compare_aligned_tokens(lookup_join(excerpts_df, items, ["item"]), window_size)
    )
    return compared_df.filter("is_quoted or matched_tokens > 0 and is_consistent")


def _with_words_and_template(df: DataFrame) -> DataFrame:
    """Add the lowercased ``words`` and the ``template`` columns, derived from ``tokens``."""
    df = df.withColumn("words", F.transform("tokens", lambda token: F.lower(token)))
    return df.withColumn("template", F.zip_with("tokens", "words", template_token))


def _hash_tokens(column_name: str) -> Column:
    return F.transform(column_name, lambda token: F.xxhash64(token))


def _hash_item_windows(items_df: DataFrame, window_size: int) -> MeasuredCheckpoint:
    """Return the ``hash``, source item and position of each benchmark window with enough fixed tokens.

    Windows are deduplicated per item, since slot consistency is checked for each item separately.
    Windows also count as distinct if their slots refer back to the item's earlier values differently.
    A template window with too few fixed tokens is extended until it has enough.
    """
    backreference_expr = (
        "if(startswith(template[i], '<'), i + 1 - array_position(words, word), 0)"
    )
    fixed_positions_expr = "filter(sequence(0, size(words) - 1), i -> not startswith(template[i], '<')) as fixed"
    templates_df = checkpoint(_with_words_and_template(items_df)).selectExpr(
        "*",
        f"transform(words, (word, i) -> {backreference_expr}) as echoes",
        f"least(size(words), {window_size}) as size",
        fixed_positions_expr,
    )
    # Don't extend windows that start at a slot: the result would just contain the window starting one token later.
    last_fixed_expr = f"get(fixed, int(nullif(array_position(fixed, item_position), 0)) + {MIN_FIXED_TOKENS - 2})"
    positions_df = templates_df.selectExpr(
        "*", "explode(sequence(0, size(words) - size)) as item_position"
    )
    windows_df = positions_df.selectExpr(
        "*", f"greatest(size, {last_fixed_expr} - item_position + 1) as span"
    ).selectExpr(
        "struct(item, item_position, size(words) as item_length) as source",
        """inline(array(
            struct(size, slice(words, item_position + 1, size) as form, array() as echoes),
            struct(
                span as size,
                slice(template, item_position + 1, span) as form,
                slice(echoes, item_position + 1, span) as echoes
            )
        ))""",
    )
    eligible_df = windows_df.filter(
        f"size(filter(form, token -> not startswith(token, '<'))) >= {MIN_FIXED_TOKENS}"
    )
    distinct_windows = eligible_df.groupBy(
        F.xxhash64(_hash_tokens("form")).alias("hash"), "size", "echoes", "source.item"
    )
    distinct_windows = distinct_windows.agg(F.min("source").alias("source"))
    return measure(
        distinct_windows.select("hash", "size", "source.*"), sizes="collect_set(size)"
    )


def _hash_document_windows(
    texts_df: DataFrame, sizes: list[int], window_size: int
) -> DataFrame:
    """Return a ``hash`` for each window size at every ``position``. Only template windows exceed ``window_size``."""

    def split_into_segments(doc_tokens: Column) -> Column:
        def extract_segment(start: Column) -> Column:
            return F.struct(
                start.alias("start"),
                F.slice(doc_tokens, start + 1, STRETCH + max(sizes) - 1).alias(
                    "tokens"
                ),
            )

        return F.transform(
            F.sequence(F.lit(0), F.size(doc_tokens), F.lit(STRETCH)), extract_segment
        )

    segments_df = _with_words_and_template(
        texts_df.select(
            "key", F.inline(let(tokenize(F.col("text")), split_into_segments))
        )
    )
    segments_df = segments_df.select(
        "key",
        "start",
        _hash_tokens("words").alias("words"),
        _hash_tokens("template").alias("template"),
    )
    positions_df = segments_df.selectExpr(
        "*", f"explode(sequence(0, least(size(words), {STRETCH - 1}))) as step"
    )
    hash_specs = [("words", size) for size in sizes if size <= window_size] + [
        ("template", size) for size in sizes
    ]
    hash_exprs = [
        f"xxhash64(slice({column_name}, step + 1, {size}))"
        for column_name, size in hash_specs
    ]
    return positions_df.selectExpr(
        "key",
        "start + step as position",
        f"explode(array({', '.join(hash_exprs)})) as hash",
    )


def _compare_aligned_tokens(aligned_df: DataFrame, window_size: int) -> DataFrame:
    """Compare item ``tokens`` with the aligned document tokens in ``found``, which are null where out of bounds."""
    min_run_length = F.least(F.size("pairs"), F.lit(window_size))

    def compare_tokens(item_token: Column, doc_token: Column) -> Column:
        kind = template_token(item_token, F.lower(item_token))
        is_equal = F.lower(item_token).eqNullSafe(F.lower(doc_token))
        matches_template = is_equal | kind.eqNullSafe(
            template_token(doc_token, F.lower(doc_token))
        )
        values = F.struct(
            F.lower(item_token).alias("was"), F.lower(doc_token).alias("now")
        )
        return F.struct(
            kind.alias("kind"),
            values.alias("values"),
            is_equal.alias("same"),
            matches_template.alias("fits"),
        )

    def filter_to_long_runs(field: str) -> Column:
        """Return the pairs in runs where ``field`` is true for at least ``min_run_length`` consecutive tokens."""
        flags = F.array_join(
            F.transform("pairs", lambda pair: F.when(pair[field], "y").otherwise("n")),
            "",
        )
        run_masks = F.transform(
            F.split(flags, "n"),
            lambda run: F.array_append(
                F.array_repeat(F.length(run) >= min_run_length, F.length(run)), False
            ),
        )
        return F.array_compact(
            F.zip_with(
                "pairs", F.flatten(run_masks), lambda pair, in_run: F.when(in_run, pair)
            )
        )

    def has_consistent_mapping(pairs: Column, key_field: str) -> Column:
        return F.size(F.array_distinct(pairs["values"])) == F.size(
            F.array_distinct(pairs["values"][key_field])
        )

    paired_df = aligned_df.select(
        "key", "item", F.zip_with("tokens", "found", compare_tokens).alias("pairs")
    )
    matched_df = paired_df.withColumns(
        {
            "matched": filter_to_long_runs("fits"),
            "is_quoted": F.size(filter_to_long_runs("same")) > 0,
        }
    )
    slot_pairs = F.filter("matched", lambda pair: pair["kind"].startswith("<"))
    name_pairs = F.filter("matched", lambda pair: pair["kind"] == "<name>")
    return matched_df.select(
        "key",
        "item",
        "is_quoted",
        (
            has_consistent_mapping(slot_pairs, "was")
            & has_consistent_mapping(name_pairs, "now")
        ).alias("is_consistent"),
        F.size("matched").alias("matched_tokens"),
        F.size(F.filter("matched", lambda pair: ~pair["same"])).alias("changed_slots"),
    )
