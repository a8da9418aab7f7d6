"""Test itemized amendment changes against a line-by-line reference implementation."""

from __future__ import annotations

import json
import random
from datetime import date

from tests.helpers import assert_same_rows, values
from tests.test_scale import get_physical_plan
from tillbook.operators.ledger.amendments import AMENDMENT_SCHEMA, itemize_changes

COMPARED_COLUMNS = "header_pos", "change", "created_line", "edited_line", "difference"


def content(lines: list[tuple], day: str = "2023-06-01", adjustment: int = 0) -> str:
    entries = [{"item": item, "rate": rate} for item, rate in lines]
    return json.dumps({"doc_date": day, "adjustment": adjustment, "lines": entries})


def make_amendments_df(spark, *version_pairs: tuple[str, str]):
    rows = [
        ("june.csv", n, "", "bill", "Eko", None, *pair)
        for n, pair in enumerate(version_pairs)
    ]
    return spark.createDataFrame(rows, AMENDMENT_SCHEMA)


def reference_changes(created: list[tuple], edited: list[tuple]) -> list[tuple]:
    old, new, changes = dict(enumerate(created, 1)), dict(enumerate(edited, 1)), []
    for change, match_key in (
        (None, slice(0, 2)),
        ("rate", slice(0, 1)),
        ("item", slice(1, 2)),
    ):
        for n, line in list(old.items()):
            if m := next(
                (m for m in new if new[m][match_key] == line[match_key]), None
            ):
                changes.append(
                    (change, n, m, (new.pop(m)[1] or 0) - (old.pop(n)[1] or 0))
                )
    changes += [("line_removed", n, None, -(rate or 0)) for n, (_, rate) in old.items()]
    changes += [("line_added", None, m, rate or 0) for m, (_, rate) in new.items()]
    fallback_change = "reference" if created == edited else "line_order"
    return [row for row in changes if row[0]] or [(fallback_change, None, None, 0)]


def test_itemizes_header_and_line_changes(spark):
    created = content([("Soap", 5), ("Tea", 7), ("Oil", 9), ("Salt", 2)], adjustment=1)
    edited = content(
        [("Rice", 30), ("Soap", 5), ("Tea", 8), ("Öl", 9)], day="2023-06-02"
    )
    changes_df = itemize_changes(make_amendments_df(spark, (created, edited)))
    assert values(
        changes_df, "change", "created_item", "edited_item", "difference"
    ) == [
        ("adjustment", None, None, -1),
        ("date", None, None, 0),
        ("item", "Oil", "Öl", 0),
        ("line_added", None, "Rice", 30),
        ("line_removed", "Salt", None, -2),
        ("rate", "Tea", "Tea", 1),
    ]
    dates = values(
        changes_df.dropna(subset="created_date"), "created_date", "edited_date"
    )
    assert dates == [(date(2023, 6, 1), date(2023, 6, 2))]


def test_changes_match_reference_implementation(spark):
    rng = random.Random(1)

    def generate_lines() -> list[tuple]:
        items = rng.choices(["Soap", "soap", None], k=rng.randrange(6))
        return [(item, rng.choice([None, -1, 0, 5])) for item in items]

    version_pairs = [(generate_lines(), generate_lines()) for _ in range(300)]
    version_pairs += [(created, created[::-1]) for created, _ in version_pairs[:30]]
    amendments_df = make_amendments_df(
        spark, *(tuple(map(content, pair)) for pair in version_pairs)
    )
    expected = [
        (n, *row)
        for n, pair in enumerate(version_pairs)
        for row in reference_changes(*pair)
    ]
    assert_same_rows(
        itemize_changes(amendments_df.union(amendments_df)).select(*COMPARED_COLUMNS),
        expected,
    )
    assert len({row[1] for row in expected}) == 6


def test_matches_many_identical_lines_without_join(spark):
    lines = [("Soap", 5)] * 30_000
    changes_df = itemize_changes(
        make_amendments_df(spark, (content(lines), content([("Tea", 1), *lines])))
    )
    assert "Join" not in get_physical_plan(changes_df)
    assert values(changes_df, *COMPARED_COLUMNS) == [(0, "line_added", None, 1, 1)]
