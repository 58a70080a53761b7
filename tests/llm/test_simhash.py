import random
import re
from collections import Counter
from itertools import combinations

import pyarrow.parquet as pq
import pytest
import xxhash

from stockroute.llm.queries import simhash_components
from stockroute.llm.simhash import drop_near_duplicates, find_hamming_pairs
from tests.llm.corpus import EDGE_CASE_TEXTS, records, write_corpus
from tests.support import sample_extract_path, values


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    bits = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * column.count("1") > len(bits)] for column in zip(*bits)),
        2,
    )


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


@pytest.mark.parametrize(
    ("max_distance", "bucket_limit"), [(1, None), (2, None), (2, 3), (3, 10), (5, None)]
)
def test_hamming_pairs_match_brute_force(spark, max_distance, bucket_limit):
    rng = random.Random(max_distance)
    fingerprints = set()
    for centre in (0, 2**63, 2**64 - 1, rng.getrandbits(64)):
        for _ in range(80):
            flipped_bits = rng.sample(
                [0, 1, 15, 21, 31, 32, 33, 42, 62, 63], rng.randint(0, 4)
            )
            fingerprints.add((centre ^ sum(1 << bit for bit in flipped_bits)) - 2**63)
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    ).coalesce(2)
    pairs = find_hamming_pairs(fingerprints_df, max_distance, bucket_limit).collect()
    expected = {
        pair
        for pair in combinations(sorted(fingerprints), 2)
        if hamming_distance(*pair) <= max_distance
    }
    assert {tuple(sorted(pair)) for pair in pairs} == expected


def test_fingerprints_and_components_match_brute_force(spark, tmp_path):
    sample = pq.read_table(f"{sample_extract_path('sf0.001')}/documents.parquet")[
        "text"
    ].to_pylist()
    words = max(sample, key=len).split()[:600]
    sliding_windows = [
        " ".join(words[start : start + 500]) for start in range(0, 100, 2)
    ]
    texts = [*EDGE_CASE_TEXTS, *sample, *sliding_windows, *[sample[0]] * 100]
    fingerprints = [reference_fingerprint(text) for text in texts]
    components = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if hamming_distance(fingerprints[i], fingerprints[j]) <= 2:
            low, high = sorted((components[i], components[j]))
            components = [
                low if component == high else component for component in components
            ]

    rows = records(
        simhash_components(spark, write_corpus(tmp_path, enumerate(texts))).orderBy(
            "doc_id"
        )
    )
    assert [row["fingerprint"] for row in rows] == [
        f"{value:016x}" for value in fingerprints
    ]
    assert [row["component_id"] for row in rows] == components
    assert (
        max(
            hamming_distance(value, fingerprints[component])
            for value, component in zip(fingerprints, components)
        )
        > 2
    )


def test_deduplication_keeps_one_edge_case_row_per_component(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert Counter(values(deduplicated_df, "doc_id")) == Counter(
        [-(2**63), 3, 4, 5, 6, 7, 8, 20, 21, 22, 22, None, None]
    )


def test_empty_corpus_returns_no_components(spark, empty_corpus):
    assert simhash_components(spark, empty_corpus).collect() == []
