import re
import unicodedata

import pytest

from hammerlot.operators import moderation
from hammerlot.plans import safety
from tests import small_site
from tests.support import (
    day,
    create_table_df,
    run_duckdb_query,
    collect_sorted_rows,
    write_input_tables,
)


def test_lookalike_matching_ignores_width_ascii_case_and_surrounding_whitespace(spark):
    names = [
        "ann",
        "ANN\t",
        "　ａnn",
        "a nn",
        "Émile",
        "émile",
        "Émile",
        " ",
        "\n",
        "ann",
    ]
    users = create_table_df(
        spark, "users", [(i, name, None, day(i // 2)) for i, name in enumerate(names)]
    )
    lookalikes = moderation.find_lookalike_usernames(users)
    assert collect_sorted_rows(lookalikes, "user_id", "original_id", "group_size") == [
        (1, 0, 4),
        (2, 0, 4),
        (6, 4, 2),
        (9, 0, 4),
    ]


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_lookalike_usernames_match_python_reference(spark, request, folder):
    input_dir = request.getfixturevalue(folder)
    groups = {}
    for user in run_duckdb_query(
        input_dir, "FROM users ORDER BY created_at, user_id"
    ).to_pylist():
        nfkc_name = unicodedata.normalize("NFKC", user["username"])
        normalized_name = re.sub(
            "[A-Z]", lambda match: match[0].lower(), nfkc_name
        ).strip(" \t\r\n")
        groups.setdefault(normalized_name, []).append(
            (user["user_id"], user["username"])
        )
    groups.pop("", None)

    expected = [
        (*user, *group[0], len(group))
        for group in groups.values()
        for user in group[1:]
    ]
    assert collect_sorted_rows(safety.lookalike_usernames(spark, input_dir)) == sorted(
        expected
    )


def test_shill_detection_flags_frequent_leader_winning_at_most_half(spark, tmp_path):
    bid_values = [(item, 2, 11) for item in (1, 2, 3, 5)] + [
        (item, 3, 12) for item in (1, 2, 6)
    ]
    bids = [(i, *values, day(2), day(2)) for i, values in enumerate(bid_values)]
    input_dir = write_input_tables(tmp_path, **small_site.TABLES | {"bids": bids})
    assert collect_sorted_rows(safety.shill_bidding_suspects(spark, input_dir)) == [
        (1, 2, 4, 2, 4, 1.0)
    ]
