"""Report and replication jobs against their expected-result SQL, on regular and odd data."""

import pytest

from helpers import assert_same
from mirrorkit.plans import  replication, replication_sql


def test_net_changes_matches_expected_sql(spark, sf001):
    # Two different deletes of one key in one version may be reported either
    # way, so the comparison runs on the regular data only.
    assert_same(replication.net_changes(spark, sf001), sf001, replication_sql.NET_CHANGES_SQL)
    assert_same(
        replication.net_changes_delete_tie(spark, sf001), sf001, replication_sql.NET_CHANGES_DELETE_TIE_SQL
    )
