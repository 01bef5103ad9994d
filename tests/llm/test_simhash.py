"""Test SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
from functools import reduce
from itertools import combinations
from operator import xor

import pytest
import xxhash

from podiumfit.errors import ConfigurationError
from podiumfit.llm import jobs
from podiumfit.llm.components import connected_components
from podiumfit.llm.simhash import (
    covering_masks,
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from podiumfit.sources.inline import inline_table
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    generate_synthetic_text,
    documents,
    with_conflicting_columns,
    split_words,
)
from tests.support.compare import assert_rows

ORIGINAL_TEXT = generate_synthetic_text("ka lo mi su ten dra vo pel", 600, 1)


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def fingerprint(text):
    words = split_words(ascii_lower(text))
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    bits = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join(str(int(2 * votes.count("1") > len(bits))) for votes in zip(*bits)),
        2,
    )


def reference_connected_components(fingerprints, max_distance=3):
    """Map each key in ``fingerprints`` to the smallest key in its connected component."""
    groups = {key: {key} for key in fingerprints}
    for a, b in combinations(fingerprints, 2):
        if (
            groups[a] is not groups[b]
            and ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count()
            <= max_distance
        ):
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return {key: min(group) for key, group in groups.items()}


def perturb_text(text, seed):
    words = text.split()
    words[random.Random(seed).randrange(len(words))] = f"edit{seed}"
    return " ".join(words)


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_at_least_one_mask_excludes_all_differing_bits(distance):
    for shared_mask in (0, covering_masks(3)[0]):
        masks, free_bits = covering_masks(distance, shared_mask), [
            1 << bit for bit in range(64) if not shared_mask >> bit & 1
        ]
        assert len(masks) == 2 ** (distance + 1) - 1 and all(
            mask & shared_mask == shared_mask != mask for mask in masks
        )
        assert all(
            any(mask & sum(bits) == 0 for mask in masks)
            for bits in combinations(free_bits, distance)
        )


@pytest.mark.parametrize(("distance", "max_bucket_rows"), [(3, 2048), (3, 24), (1, 2)])
def test_links_preserve_connectivity_in_oversized_buckets(
    spark, distance, max_bucket_rows
):
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(4)]
    bits = [1 << bit for bit in range(3, 64, 3)]
    near_duplicates = (
        reduce(xor, rng.sample(bits, rng.randint(0, 7)), centre)
        for centre in centres * 150
    )
    values = [
        to_signed_int64(value) for value in [0, 2**64 - 1, 2**63, *near_duplicates]
    ]
    df = inline_table(spark, zip(values), "fingerprint long")
    expected = reference_connected_components(
        {value: value for value in values}, distance
    )
    components_df = connected_components(
        link_fingerprints(df, distance, max_bucket_rows)
    )
    assert_rows(
        components_df, [(node, root) for node, root in expected.items() if node != root]
    )


def test_connected_components_of_long_chain_and_large_star_across_partitions(
    spark, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    chain = random.Random(0).sample(range(400), 400)
    edges = [
        *zip(chain, chain[1:]),
        *((9000, leaf) for leaf in range(1000, 4000)),
        (-5, -5),
        (None, -6),
        (-7, -8),
    ]
    expected = [(node, 0) for node in range(1, 400)] + [
        (node, 1000) for node in range(1001, 4000)
    ]
    expected += [(9000, 1000), (-7, -8)]
    assert_rows(
        connected_components(inline_table(spark, edges * 2, "node long, parent long")),
        expected,
    )


def test_groups_edge_case_texts_and_near_duplicates(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "TWO  WORDS",
        *[ORIGINAL_TEXT] * 30,
        *(perturb_text(ORIGINAL_TEXT, seed) for seed in range(40)),
    ]
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in enumerate(texts)}
    roots = reference_connected_components(fingerprints)
    assert len(set(roots.values())) < len(set(fingerprints.values()))
    groups = near_duplicate_groups(with_conflicting_columns(documents(spark, texts)))
    assert_rows(
        groups,
        [
            (doc_id, to_signed_int64(fingerprints[doc_id]), roots[doc_id])
            for doc_id in fingerprints
        ],
    )


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    rows = [
        (None, ORIGINAL_TEXT),
        (5, ORIGINAL_TEXT),
        (5, ORIGINAL_TEXT),
        (9, ORIGINAL_TEXT.upper()),
        (5, "another text"),
    ]
    rows += [(None, "unnamed"), (None, "unnamed"), (3, None), (4, "")]
    ids, texts = zip(*rows)
    docs = with_conflicting_columns(documents(spark, texts, ids))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert_rows(
        deduplicated_df.select("doc_id", "text"),
        [(5, ORIGINAL_TEXT), (5, "another text"), (None, "unnamed"), (3, None)],
    )


def test_handles_empty_input_and_rejects_invalid_settings(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0
    with pytest.raises(ConfigurationError):
        link_fingerprints(spark.range(1).toDF("fingerprint"), 3, max_bucket_rows=7)


def test_job_matches_pairwise_comparison(spark, sample_dir, sample_texts):
    fingerprints = dict(enumerate(map(fingerprint, sample_texts)))
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in reference_connected_components(fingerprints).items()
    ]
    assert_rows(jobs.group_near_duplicates(spark, sample_dir), expected)
