"""Tests for applying signups, change feed records and erasures to the user table in any order."""

import random

import pytest

from footfall import schemas
from footfall.maintenance.users import (
    apply_changes,
    erase_users,
    insert_new_users,
    invalid_signup_table,
    with_last_change,
)
from footfall.sources.stores import user_table
from footfall.sources.table import CommitMarker
from tests.builders import (
    make_profile_change,
    create_df,
    collect_sorted_rows,
    user,
    users,
)


@pytest.fixture
def table(spark, tmp_path):
    seeded_table = user_table(spark, str(tmp_path / "users"))
    seeded_table.append(users(user("annabel"), user("bob")))
    return seeded_table


def create_changes_df(*rows):
    return create_df(schemas.PROFILE_CHANGE, list(rows))


def test_out_of_order_changes_match_in_order_replay(table):
    rng = random.Random(5)
    user_ids = ["", "annabel", "annabel ", "Annabel", "😀", "bob"]
    changes = [
        make_profile_change(n, rng.choice(user_ids), rng.random() < 0.3, city=f"c{n}")
        for n in range(18)
    ]
    rng.shuffle(changes)
    for batch_id in range(3):
        apply_changes(
            table,
            create_changes_df(*changes[6 * batch_id : 6 * batch_id + 6]),
            CommitMarker("feed", batch_id),
        )
        expected = dict.fromkeys(["annabel", "bob"], ("Osterby", None))
        for row in sorted(
            changes[: 6 * batch_id + 6], key=lambda row: row["change_id"]
        ):
            expected[row["user_id"]] = not row["is_deleted"] and (
                row["city"],
                row["change_id"],
            )
        actual = collect_sorted_rows(
            with_last_change(table), "user_id", "city", "last_change_id"
        )
        assert actual == sorted(
            (user_id, *state) for user_id, state in expected.items() if state
        )


def test_change_rewrites_only_affected_bucket_and_skips_replayed_batch(table):
    table.overwrite(users(*(user(f"u{i}") for i in range(50))))
    parts_before = set(table.current().parts)
    for change_id in (1, 2):
        apply_changes(
            table,
            create_changes_df(
                make_profile_change(change_id, "u7", city=f"c{change_id}")
            ),
            CommitMarker("feed", 0),
        )
    assert len(parts_before - set(table.current().parts)) == 1 < len(parts_before)
    assert collect_sorted_rows(
        table.read().filter("city != 'Osterby'"), "user_id", "city"
    ) == [("u7", "c1")]


def test_deleted_user_can_sign_up_again(spark, table, tmp_path):
    apply_changes(
        table, create_changes_df(make_profile_change(5, "annabel", is_deleted=True))
    )
    signups_df = create_df(
        schemas.SIGNUP, [user("annabel", city="Anew") | {"signup_id": 1}]
    )
    insert_new_users(
        table, signups_df, invalid_signup_table(spark, str(tmp_path / "invalid"))
    )
    apply_changes(
        table, create_changes_df(make_profile_change(5, "annabel", is_deleted=True))
    )
    assert collect_sorted_rows(table.read(), "user_id", "city") == [
        ("annabel", "Anew"),
        ("bob", "Osterby"),
    ]


def test_stale_change_does_not_restore_erased_user(spark, table, tmp_path):
    apply_changes(
        table, create_changes_df(make_profile_change(5, "annabel", is_deleted=True))
    )
    erase_users(table, spark.createDataFrame([("annabel",)], ["user_id"]))
    apply_changes(table, create_changes_df(make_profile_change(4, "annabel")))
    assert collect_sorted_rows(table.read(), "user_id") == [("bob",)]
    assert not any(
        b"annabel" in file.read_bytes() for file in tmp_path.rglob("*.parquet")
    )
