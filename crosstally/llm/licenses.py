"""Licence detection using an exact set-similarity join between text blocks and licence templates.

A block matches a template if it contains a minimum fraction of the template's distinct words. Words
are sorted by ascending block frequency in the corpus, and only a prefix of each side is joined
(prefix filtering; Xiao et al., 2008). The filters cause no false negatives. Everything runs in
Spark SQL.
"""

import json
import math
import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    from_json,
    inline,
    lit,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    translate,
)

from crosstally.functions.sql_text import sql_list, sql_literal
from crosstally.llm.common.frames import KeyedTable
from crosstally.llm.license_templates import PHRASES, TEMPLATES
from crosstally.runtime.workspace import materialize

Templates = Sequence[tuple[str, str]]

# After ASCII lowercasing, a word is a sequence of letters, digits and non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Split blocks at blank lines or lines that end a sentence, so line-wrapped notices stay intact.
_BLOCK_END_PATTERN = r"[.!?\n]\r?\n"
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def scan_licenses(
    docs: DataFrame,
    templates: Templates = TEMPLATES,
    phrases: Templates = PHRASES,
    min_containment: float = 0.9,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Detect the licences declared in each document and add the following columns.

    - ``n_words``: the word count;
    - ``places``: the zero-based ``word`` index and ``label`` of each phrase occurrence;
    - ``matches``: the zero-based ``block`` index, ``label`` and ``containment`` of each template
      match. ``outdone`` marks it as superseded by another match in the block that covers all its
      words with at least the same containment, as "CC BY-NC" supersedes "CC BY";
    - ``labels``: the sorted labels of all phrase occurrences and non-superseded matches;
    - ``score``: 1 if any phrase occurs, otherwise the highest containment, or 0 with no matches.

    Null or empty text yields zero words, empty arrays and a score of 0. Long texts are not
    truncated. Tied templates are all reported. Duplicate rows and rows with null ids are preserved,
    and empty input returns an empty result. Other columns pass through unless their names conflict
    with an output column.
    """
    if not 0 < min_containment <= 1:
        raise ValueError(
            f"Containment is a share above 0 and up to 1, got {min_containment}"
        )
    if not templates or not all(
        _tokenize_template(text) for _, text in (*templates, *phrases)
    ):
        raise ValueError(
            "A scan needs templates, and every template and phrase needs a word"
        )
    table = KeyedTable(docs, id=id_col, text=text_col)
    tokenized = table.rows.withColumn("words", _tokenize(coalesce("text", lit(""))))
    with_phrases = tokenized.withColumns(
        {"n_words": size("words"), "places": _find_phrase_positions(phrases)}
    )
    with_matches = with_phrases.join(
        _match_templates(table.rows, templates, min_containment), "key", "left"
    )
    labels_expr = "array_union(places.label, filter(matches, m -> NOT m.outdone).label)"
    return table.result(
        with_matches.withColumn("matches", coalesce("matches", array())),
        n_words=col("n_words").cast("long"),
        places="places",
        matches="matches",
        labels=sort_array(expr(labels_expr)),
        score=expr(
            "IF(size(places) > 0, 1D, coalesce(array_max(matches.containment), 0D))"
        ),
    )


def _tokenize(text: Column) -> Column:
    lowercased = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return regexp_extract_all(lowercased, lit(_WORD_PATTERN), 0)


def _tokenize_template(text: str) -> list[str]:
    return re.findall(_WORD_PATTERN, text.translate(_LOWER_CASE))


def _find_phrase_positions(phrases: Templates) -> Column:
    """Find phrase positions in ``words``, skipping texts that lack the phrase's longest word."""
    array_exprs = ["CAST(array() AS array<struct<word: long, label: string>>)"]
    for label, text in phrases:
        words = _tokenize_template(text)
        prefilter = f"array_contains(words, {sql_literal(max(words, key=len))})"
        is_match = f"slice(words, at + 1, {len(words)}) = array({sql_list(words)})"
        starts = (
            f"filter(sequence(0, IF({prefilter}, size(words), 0)), at -> {is_match})"
        )
        occurrence = f"named_struct('word', BIGINT(at), 'label', {sql_literal(label)})"
        array_exprs.append(f"transform({starts}, at -> {occurrence})")
    return sort_array(expr(f"concat({', '.join(array_exprs)})"))


def _match_templates(
    docs: DataFrame, templates: Templates, min_containment: float
) -> DataFrame:
    """Return the template ``matches`` for each document with at least one match."""
    template_sets = [
        (label, set(_tokenize_template(text))) for label, text in templates
    ]
    vocabulary = sorted(set().union(*(words for _, words in template_sets)))
    blocks = materialize(_tokenize_blocks(docs, vocabulary), "blocks")
    block_counts = dict(
        blocks.selectExpr("explode(words) AS word").groupBy("word").count().collect()
    )
    words_by_frequency = sorted(vocabulary, key=lambda word: block_counts.get(word, 0))

    index = _build_prefix_index(
        docs.sparkSession, template_sets, words_by_frequency, min_containment
    )
    min_overlap = min(
        _min_overlap(words, min_containment) for _, words in template_sets
    )
    # Search the most frequent words first so that most lookups finish early.
    rank = f"INT({len(vocabulary)} - array_position(array({sql_list(words_by_frequency[::-1])}), word))"
    ranked = blocks.withColumn(
        "own", expr(f"sort_array(transform(words, word -> {rank}))")
    )
    prefix = f"slice(own, 1, greatest(size(own) - {min_overlap} + 1, 0))"
    probes = ranked.selectExpr("*", f"posexplode({prefix}) AS (own_place, token)")

    length_filter = expr("size(own) >= needed")
    positional_filter = expr(
        "least(size(own) - own_place, size(tokens) - place) >= needed"
    )
    candidates = probes.join(broadcast(index), "token").filter(
        length_filter & positional_filter
    )
    overlaps = candidates.withColumn("shared", array_intersect("own", "tokens"))
    # Deduplicate pairs that join on multiple tokens by keeping only the first shared token.
    verified = overlaps.filter("size(shared) >= needed AND array_min(shared) = token")
    return _collect_matches_by_document(
        verified.withColumn("containment", size("shared") / size("tokens"))
    )


def _tokenize_blocks(docs: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """Return each block's distinct vocabulary words, since only those can overlap a template."""
    blocks = docs.select(
        "key", posexplode(split("text", _BLOCK_END_PATTERN)).alias("block", "text")
    )
    vocabulary_words = F.filter(
        _tokenize(col("text")), lambda word: word.isin(vocabulary)
    )
    return blocks.select(
        "key", "block", array_distinct(vocabulary_words).alias("words")
    )


def _min_overlap(words: set[str], min_containment: float) -> int:
    return max(1, math.ceil(round(min_containment * len(words), 9)))


def _build_prefix_index(
    spark: SparkSession,
    template_sets: Sequence[tuple[str, set[str]]],
    words_by_frequency: Sequence[str],
    min_containment: float,
) -> DataFrame:
    """Index each template's k + 1 rarest tokens, where k is the number a match may be missing."""
    ranks = {word: rank for rank, word in enumerate(words_by_frequency)}
    entries = []
    for label, words in template_sets:
        tokens, min_overlap = sorted(ranks[word] for word in words), _min_overlap(
            words, min_containment
        )
        entries += [
            {
                "token": token,
                "place": position,
                "label": label,
                "tokens": tokens,
                "needed": min_overlap,
            }
            for position, token in enumerate(tokens[: len(tokens) - min_overlap + 1])
        ]
    schema = "array<struct<token: int, place: int, label: string, tokens: array<int>, needed: int>>"
    return spark.range(0, 1, 1, 1).select(
        inline(from_json(lit(json.dumps(entries)), schema))
    )


def _collect_matches_by_document(verified: DataFrame) -> DataFrame:
    block_matches = collect_list(struct("label", "containment", "shared")).alias(
        "rivals"
    )
    exploded = (
        verified.groupBy("key", "block")
        .agg(block_matches)
        .select("*", inline("rivals"))
    )
    is_superseded = expr(
        """exists(rivals, rival ->
            size(array_except(shared, rival.shared)) = 0 AND rival.containment >= containment
            AND (rival.containment > containment OR size(rival.shared) > size(shared)))"""
    )
    match = struct("block", "label", "containment", is_superseded.alias("outdone"))
    return exploded.groupBy("key").agg(sort_array(collect_list(match)).alias("matches"))
