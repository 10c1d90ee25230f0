import pytest

from tallyhouse.errors import Refused
from tallyhouse.models.declarations import CRATES_KEYWORDS, VERSION_DOWNLOADS
from tallyhouse.warehouse.changes import compare_snapshots, latest_changes
from tests.support import collect_sorted_rows


def test_compares_rows_by_key_without_truncating_text(frame):
    schema = "id long, size long, text string"
    long_text = "x" * 5000
    old_df = frame(
        schema,
        [
            (1, None, None),
            (2, 5, long_text),
            (3, 5, long_text + "a"),
            (4, None, ""),
            (5, None, None),
        ],
    )
    new_df = frame(
        schema,
        [
            (1, None, None),
            (2, 5, long_text),
            (3, 5, long_text + "b"),
            (4, 0, None),
            (None, 1, ""),
        ],
    )
    assert collect_sorted_rows(compare_snapshots(old_df, new_df, ["id"])) == [
        (3, "changed", "text"),
        (4, "changed", "size,text"),
        (5, "removed", None),
        (None, "added", None),
    ]


def test_latest_changes_for_table_without_primary_key(warehouse, frame):
    for rows in ([(9, 9)], [(1, 1), (1, 2), (1, 2)], [(1, 1), (1, 1), (2, 2)]):
        warehouse.publish(CRATES_KEYWORDS, frame(CRATES_KEYWORDS.schema, rows))
    assert collect_sorted_rows(latest_changes(warehouse, CRATES_KEYWORDS)) == [
        (1, 2, "removed", None),
        (2, 2, "added", None),
    ]


@pytest.mark.parametrize(
    "model", [CRATES_KEYWORDS, VERSION_DOWNLOADS], ids=lambda model: model.name
)
def test_latest_changes_requires_previous_snapshot(warehouse, frame, model):
    warehouse.load(model, frame(model.schema))
    with pytest.raises(Refused, match="snapshot"):
        latest_changes(warehouse, model)
