from __future__ import annotations

import random
import re

import pytest

from tests.helpers import assert_same_rows, values
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tillbook.llm import phrase_index
from tillbook.llm.phrase_index import (
    contamination,
    drop_contaminated,
    search,
    write_index,
)


def make_benchmark_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "item_id long, text string").coalesce(1)
    )


def words(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def reference_hit_positions(
    text: str | None, item: str | None, window: int, slop: int
) -> set[int]:
    doc_words = words(text)
    item_words = words(item)
    hit_positions = set()
    phrases = {
        tuple(item_words[n : n + window])
        for n in range(max(len(item_words) - window + 1, 1))
    }
    for phrase in phrases - {()}:
        for start in (n for n, word in enumerate(doc_words) if word == phrase[0]):
            matched = 0
            for position in range(
                start, min(start + len(phrase) + slop, len(doc_words))
            ):
                matched += doc_words[position] == phrase[matched]
                if matched == len(phrase):
                    hit_positions.update(range(start, position + 1))
                    break
    return hit_positions


def test_contamination_matches_reference(spark):
    passage = prose(1, 30).split()
    items = [
        (10, " ".join(passage)),
        (9, " ".join(passage[5:20])),
        (3, "DéJà vu"),
        (None, "x"),
    ]
    items += [(4, None), (5, "?!"), items[0]]
    rows = make_edge_case_rows(
        [
            f"{prose(2, 9)}. {', '.join(passage).upper()}",
            " ".join(passage[:9]),
            " ".join(passage[9:18]),
            f"{prose(3, 40_000)} {' '.join(passage[18:])} and {' '.join(passage[:10])}",
        ]
    )

    def build_expected_row(doc_id, text):
        hits = [
            (item_id, reference_hit_positions(text, item, 10, 0))
            for item_id, item in items
        ]
        matched_ids = sorted(
            {str(item_id) for item_id, hit in hits if hit and item_id is not None}
        )
        return (
            doc_id,
            len(words(text)),
            len(set().union(*(hit for _, hit in hits))),
            matched_ids,
        )

    result_df = contamination(
        documents(spark, rows, 1), make_benchmark_df(spark, items)
    ).drop("matches")
    assert_same_rows(result_df, [build_expected_row(*row) for row in rows])


@pytest.mark.parametrize("slop", [0, 2])
def test_phrase_and_proximity_search_match_reference_across_segments_and_blocks(
    spark, tmp_path, slop
):
    rng = random.Random(slop)
    texts, items = (
        [
            " ".join(rng.choices("aaabbcde", k=rng.randrange(word_limit)))
            for _ in range(count)
        ]
        for count, word_limit in ((60, 40), (12, 9))
    )
    index = write_index(
        documents(spark, enumerate(texts)), f"{tmp_path}/index", segment_bytes=300
    )
    matches = search(
        index, make_benchmark_df(spark, enumerate(items)), 4, slop, block_bytes=40
    ).collect()
    actual = [
        (m.doc_id, int(m.item_id), n) for m in matches for n in range(m.start, m.stop)
    ]
    assert sorted(actual) == [
        (doc_id, item_id, position)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        for position in sorted(reference_hit_positions(text, item, 4, slop))
    ]


def test_search_fetches_postings_in_two_passes_and_common_terms_only_for_candidates(
    spark, tmp_path, monkeypatch
):
    fetched_terms = []
    original_cogroup = phrase_index.cogroup

    def spy_cogroup(requests_df, postings_df, *keys):
        fetched_terms.append([bytes(row.word) for row in postings_df.collect()])
        return original_cogroup(requests_df, postings_df, *keys)

    monkeypatch.setattr(phrase_index, "cogroup", spy_cogroup)
    texts = ["the the red the fox ran", *["the the ran the red fox"] * 9]
    index = write_index(
        documents(spark, enumerate(texts)), f"{tmp_path}/index", segment_bytes=1
    )
    items = ["the red the fox ran", *(f"the {prose(n, 4)}" for n in range(40))]
    matches_df = search(
        index, make_benchmark_df(spark, enumerate(items)), block_bytes=20
    )
    assert values(matches_df, "doc_id", "item_id", "start", "stop") == [(0, "0", 1, 6)]
    assert [terms.count(b"the") for terms in fetched_terms] == [0, 1]


def test_drop_contaminated_removes_only_matching_rows(spark):
    clean_rows = make_edge_case_rows([prose(1, 50)])
    leaked_text = prose(2, 12)
    docs_df = documents(
        spark, [*clean_rows, (0, leaked_text), (None, f"so {leaked_text}")]
    )
    filtered_df = drop_contaminated(
        docs_df, make_benchmark_df(spark, [(1, leaked_text)])
    )
    assert values(filtered_df) == values(documents(spark, clean_rows))


def test_contamination_handles_empty_inputs(spark):
    assert (
        contamination(
            documents(spark, []), make_benchmark_df(spark, [(1, "a b")])
        ).count()
        == 0
    )
    for items in ([], [(1, "...")]):
        result_df = contamination(
            documents(spark, [(1, "a b"), (2, None)]), make_benchmark_df(spark, items)
        )
        assert values(result_df) == [(1, 2, 0, [], []), (2, 0, 0, [], [])]
