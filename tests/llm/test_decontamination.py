"""Test that edited benchmark items are detected at the target recall with no false positives."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import cgk, decontamination, queries
from tests.llm.support import (
    corpus,
    create_df,
    sort_nulls_first,
    listed,
    generate_text,
    load_sample_texts,
)

BENCHMARK_ITEMS = [(n, generate_text(9000 + n, 10 + 3 * n)) for n in range(30)]
SCHEMA = "item_id long, text string"


def reference_words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def reference_edit_distance(item_words: list, doc_words: list) -> int:
    costs = [0] * (len(doc_words) + 1)
    for i, item_word in enumerate(item_words, 1):
        prev_costs, costs = costs, [i]
        for j, doc_word in enumerate(doc_words):
            costs.append(
                min(
                    prev_costs[j] + (item_word != doc_word),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return min(costs)


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        index, (num_deleted, num_inserted) = rng.randrange(len(words)), rng.choice(
            [(1, 1), (1, 0), (0, 1)]
        )
        words[index : index + num_deleted] = [
            generate_text(rng.random(), 1)
        ] * num_inserted
    return " ".join(words)


def test_embedding_maps_small_edit_distance_to_small_hamming_distance():
    rng = np.random.default_rng(0)
    original, unrelated = rng.integers(1, 1000, (2, 300))
    shifted = np.append(np.delete(original, 5), 7)
    hash_seeds = rng.integers(1 << 64, size=(200, 540), dtype=np.uint64) | np.uint64(1)
    embeddings = cgk.embed(np.stack([original, shifted, unrelated]), hash_seeds)
    shifted_dists, unrelated_dists = (
        (embeddings[:, :, 0] != embeddings[:, :, n]).sum(axis=1) for n in (1, 2)
    )
    assert (original != shifted).sum() > 290
    assert np.median(shifted_dists) < 15 < 500 < np.median(unrelated_dists)


@pytest.mark.parametrize("block_bytes", [1 << 20, 4000])
def test_recall_and_distances_against_brute_force(spark, block_bytes):
    rng, rows, expected = random.Random(1), [], {}
    for doc_id in range(900):
        item_id, item = rng.choice(BENCHMARK_ITEMS)
        max_edits = len(item.split()) // 5
        passage = apply_random_edits(
            item, rng.choice([0, max_edits, max_edits, 2 * max_edits + 2]), rng
        )
        prefix, suffix = (
            generate_text(rng.random(), rng.choice([0, 3, 40])) for _ in range(2)
        )
        rows.append((doc_id, f"{prefix} {passage} {suffix}"))
        distance = reference_edit_distance(
            reference_words(item), reference_words(rows[-1][1])
        )
        if distance <= max_edits:
            expected[doc_id, item_id] = distance
    benchmark = create_df(spark, BENCHMARK_ITEMS, SCHEMA)
    leaks = decontamination.find_leaks(
        create_df(spark, rows), benchmark, block_bytes=block_bytes
    )
    actual = {(row.doc_id, row.item_id): row.edits for row in leaks.collect()}
    assert actual.items() <= expected.items()
    assert {pair for pair, edits in expected.items() if edits == 0} <= set(actual)
    assert len(actual) >= 0.99 * len(expected)


def test_drops_only_contaminated_rows(spark):
    words = BENCHMARK_ITEMS[5][1].split()
    clean_rows = [
        *corpus(20),
        (50, " ".join(words[:12])),
        (51, " ".join(words[12:])),
        (52, "ba de"),
    ]
    contaminated_rows = [
        (60, "«" + "—".join(words).upper() + "»"),
        (61, f"{generate_text(1, 80_000)} {BENCHMARK_ITEMS[7][1]}"),
        (62, "问：今天的天气怎么样呢？答：很好"),
        *[(1009, BENCHMARK_ITEMS[2][1]), (None, BENCHMARK_ITEMS[3][1])] * 2,
    ]
    edge_case_items = [
        (None, BENCHMARK_ITEMS[2][1]),
        (70, None),
        (71, ""),
        (72, "ba de"),
        (73, "今天的天气怎么样"),
    ]
    docs = create_df(spark, clean_rows + contaminated_rows).coalesce(1)
    leaks = decontamination.find_leaks(
        docs,
        create_df(spark, BENCHMARK_ITEMS + BENCHMARK_ITEMS + edge_case_items, SCHEMA),
    )
    assert sorted(row.item_id for row in leaks.collect()) == [2, 2, 3, 3, 5, 7, 73]
    decontaminated_df = decontamination.drop_leaks(docs, leaks)
    assert decontaminated_df.columns == docs.columns
    assert listed(decontaminated_df, "doc_id", "text") == sort_nulls_first(clean_rows)


def test_detects_exact_edited_and_partial_copies_of_long_item(spark):
    item = generate_text(77, 5_000)
    rng = random.Random(2)
    words = item.split()
    rows = [
        *corpus(5),
        (60, f"{generate_text(1, 30)} {item}"),
        *((61 + i, apply_random_edits(item, len(words) // 5, rng)) for i in range(3)),
        (64, " ".join(words[1_234:1_434])),
        (65, " ".join(words[1_234:1_264])),
    ]
    leaks = decontamination.find_leaks(
        create_df(spark, rows), create_df(spark, [(1, item)], SCHEMA)
    )
    matches = listed(leaks, "doc_id", "edits")
    assert [doc_id for doc_id, _ in matches] == [60, 61, 62, 63, 64]
    assert [doc_id for doc_id, edits in matches if edits == 0] == [60, 64]


@pytest.mark.parametrize("cells", [1 << 12, 1 << 20])
def test_shared_prompt_is_not_flagged_as_leak(monkeypatch, cells):
    monkeypatch.setattr(cgk, "_CELLS_AT_ONCE", cells)
    prompt = generate_text(5, 30)
    items = [f"{prompt} {generate_text(100 + i, 20)}" for i in range(3_000)]
    texts = [
        f"{generate_text(i, 50)} {prompt} {generate_text(50 + i, 40)}"
        for i in range(20)
    ]
    texts += [f"{generate_text(1, 9)} {items[17]}", items[2_999].rpartition(" ")[0]]
    index = decontamination.BenchmarkIndex(pa.array(items), 0.2, 0.99, 5, 100, seed=0)
    assert index.search(pa.array(texts)) == {(20, 17): 0, (21, 2_999): 1}


def test_empty_tables(spark):
    for rows, items in [([], BENCHMARK_ITEMS), (corpus(3), [])]:
        assert decontamination.find_leaks(
            create_df(spark, rows), create_df(spark, items, SCHEMA)
        ).isEmpty()


def test_query_flags_all_exact_copies_without_false_positives(spark, sample_dir):
    texts = dict(load_sample_texts(spark, sample_dir))
    items = dict(listed(queries.read_table(spark, sample_dir, "benchmark")))
    results = queries.benchmark_leaks(spark, sample_dir).collect()
    assert len(results) == len(texts)
    assert any(row.contaminated for row in results)
    for row in results:
        text = texts[row.doc_id]
        if row.contaminated:
            assert row.edits == reference_edit_distance(
                reference_words(items[row.item_id]), reference_words(text)
            )
        else:
            assert not any(item in text for item in items.values())
