from pyspark.sql.functions import array, lit

from lakelayers.llm.phrase_fingerprints import (
    lempel_ziv_phrases,
    jaccard_similarity,
    phrase_signature,
    signature_to_string,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    read_sample_table,
    with_conflicting_columns,
)


def extract_phrases_with_trie(text):
    root, phrases = {}, set()
    node, start = root, 0
    for end, character in enumerate(text, 1):
        if character in node:
            node = node[character]
        else:
            node[character] = {}
            phrases.add(text[start:end])
            node, start = root, end
    return phrases


def hash_of(phrase):
    def mix_bits(value):
        for multiplier in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
            value = value * multiplier % 2**64
            value ^= value >> 31
        return value

    return (
        mix_bits(
            sum(
                mix_bits(position * 2**21 + ord(character))
                for position, character in enumerate(phrase, 1)
            )
        )
        >> 33
    )


def exact_jaccard_similarity(left, right):
    left = extract_phrases_with_trie(left)
    right = extract_phrases_with_trie(right)
    return len(left & right) / len(left | right)


def estimate_jaccard_similarity(spark, pairs):
    pairs_df = make_documents_df(
        spark,
        [(i, *pair) for i, pair in enumerate(pairs)],
        "id int, one string, other string",
    )
    signatures_df = pairs_df.select(
        "id",
        phrase_signature("one").alias("one"),
        phrase_signature("other").alias("other"),
    )
    return [
        similarity
        for _, similarity in sorted(
            signatures_df.select("id", jaccard_similarity("one", "other")).collect()
        )
    ]


def test_lempel_ziv_parses_known_example():
    assert lempel_ziv_phrases("aababcabcdab") == {"a", "ab", "abc", "abcd"}


def test_signature_contains_bottom_k_phrase_hashes(spark):
    texts = [*EDGE_CASE_TEXTS, "one", "a" * 50_000, prose(0, 250_000)]
    df = with_conflicting_columns(make_documents_df(spark, enumerate(texts)))
    expected = [
        sorted(set(map(hash_of, extract_phrases_with_trie(text or ""))))[:128]
        for text in texts
    ]
    signatures_df = df.select("doc_id", phrase_signature("text").alias("signature"))
    actual = sorted(
        signatures_df.withColumn("text", signature_to_string("signature")).collect()
    )
    assert [row.signature for row in actual] == expected
    assert [row.text for row in actual] == [
        "-".join(map(str, hashes)) for hashes in expected
    ]
    assert df.limit(0).select(phrase_signature("text")).collect() == []


def test_jaccard_similarity_is_exact_for_short_texts_and_defined_for_empty_texts(spark):
    pairs = [
        ("abracadabra", "abrakadabra"),
        (None, ""),
        ("", "text"),
        ("same", "same"),
        ("abc", "xyz"),
    ]
    assert estimate_jaccard_similarity(spark, pairs) == [
        exact_jaccard_similarity(*pairs[0]),
        1,
        0,
        1,
        0,
    ]
    assert (
        spark.range(1)
        .select(jaccard_similarity(array(lit(1)), lit(None).cast("array<int>")))
        .first()[0]
        is None
    )


def test_jaccard_estimate_is_within_tolerance_for_long_texts(spark, sample):
    texts = [
        row["text"]
        for row in read_sample_table(sample, "documents")
        if len(row["text"]) > 2_000
    ][:80]
    pairs = [
        *zip(texts, texts[1:]),
        *((text, text[: len(text) * 3 // 4]) for text in texts),
    ]
    errors = [
        estimate - exact_jaccard_similarity(*pair)
        for estimate, pair in zip(estimate_jaccard_similarity(spark, pairs), pairs)
    ]
    assert max(map(abs, errors)) < 0.15 and abs(sum(errors) / len(errors)) < 0.03
