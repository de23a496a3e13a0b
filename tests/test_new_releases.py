"""Check that an item encoder reuses the scaling and category codes it was fitted with."""

import pyarrow.parquet as pq
import pytest

from tests.made_up import to_arrow_table, item, read_csv, view, write_tables
from viewloom.cli import run_job
from viewloom.errors import InputError
from viewloom.operators.recommending.item_encoder import ItemEncoder
from viewloom.sources.output import JobOutput

EXISTING_ITEMS = [
    item("a", 10, genre_id="LORE", language_code="AA"),
    item("b", 30, genre_id="JEST", language_code="AA"),
    item("c", None, language_code="LORE"),
]
NEW_ITEMS = [
    item("known", 40, genre_id="LORE", language_code="AA"),
    item("unknown", 0, genre_id="lore", language_code="AA"),
    item("blank", None, language_code="ZZ"),
]


def test_saved_encoder_ignores_null_and_unseen_categories(spark, tmp_path):
    old_df, new_df = (
        spark.createDataFrame(to_arrow_table("content_metadata", rows))
        for rows in (EXISTING_ITEMS, NEW_ITEMS)
    )
    encoder = ItemEncoder.load(
        ItemEncoder.fit(old_df).save(JobOutput(spark, str(tmp_path)), "encoder")
    )
    assert [row.code for row in encoder.codes.orderBy("index").collect()] == [
        "JEST",
        "LORE",
        "AA",
        "LORE",
    ]
    vectors = {row[0]: dict(row.vector) for row in encoder.encode(new_df).collect()}
    assert vectors == {
        "known": {0: 2, 2: 1, 3: 1},
        "unknown": {0: -2, 3: 1},
        "blank": {0: 0},
    }
    assert encoder.coverage(new_df).first() == (3, 1, 1, 0, 1)
    assert all(
        row.vector == [(0, 0)]
        for row in ItemEncoder.fit(old_df.limit(0)).encode(new_df).collect()
    )


def test_later_run_applies_saved_encoder_to_new_items(spark, tmp_path):
    users = [
        {"adventurer_id": user, "primary_language": "ZZ" if user == "w" else "AA"}
        for user in "uvw"
    ]
    views = [
        *(view(i, user, "a", 300) for i, user in enumerate("uvw")),
        view(3, "v", "unknown", 1),
    ]
    tables = {"content_views": views, "adventurer_metadata": users}
    first_dir = write_tables(
        tmp_path / "first", content_metadata=EXISTING_ITEMS, **tables
    )
    assert run_job(
        spark, "rec_new_releases", first_dir, str(tmp_path / "fitted")
    ).isEmpty()

    later_dir = write_tables(
        tmp_path / "later",
        content_metadata=[*EXISTING_ITEMS, item("epic", 900)],
        **tables,
    )
    pq.write_table(
        to_arrow_table("content_metadata", NEW_ITEMS), tmp_path / "new.parquet"
    )
    paths = {
        "encoder_path": f"{tmp_path}/fitted/encoder",
        "new_items_path": f"{tmp_path}/new.parquet",
    }
    recs = sorted(
        run_job(
            spark, "rec_new_releases", later_dir, str(tmp_path / "out"), **paths
        ).collect()
    )
    assert [row.score for row in recs] == pytest.approx([0.5 * 3 / 15**0.5, 0, 0, 0])
    rec_lists = sorted(
        tuple(row.values()) for row in read_csv(tmp_path / "out/recommendations")
    )
    assert rec_lists == [
        ("u", "unknown", "known"),
        ("v", "known", ""),
        ("w", "blank", ""),
    ]
    assert (
        len(pq.read_table(tmp_path / "out/vectors")) == 3
        and not (tmp_path / "out/encoder").exists()
    )
    assert read_csv(tmp_path / "out/reports/codes")[0]["n_unknown_genre_id"] == "1"
    with pytest.raises(InputError, match="no finished item encoder"):
        run_job(
            spark,
            "rec_new_releases",
            later_dir,
            str(tmp_path / "out"),
            encoder_path=later_dir,
        )
