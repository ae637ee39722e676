import hashlib
import itertools

from sparkmart.functions.keys import row_hash, surrogate_key, version_id
from tests.support import at, configured, collect_sorted_rows


def test_single_column_surrogate_key_is_md5_of_id_string(frame):
    keys_df = frame("id bigint", (-42,), (None,)).select("id", surrogate_key("id"))
    assert dict(collect_sorted_rows(keys_df)) == {
        -42: hashlib.md5(b"-42").hexdigest(),
        None: None,
    }


def test_composite_keys_distinguish_value_order_and_column_boundaries(frame):
    pairs_df = frame(
        "a int, b int", (1, 23), (12, 3), (1, 2), (2, 1), (1, None), (None, 1)
    )
    assert pairs_df.select(surrogate_key("a", "b")).distinct().count() == 6


def test_row_hashes_do_not_collide_when_values_contain_delimiters(frame):
    values = [None, "", "-", "|", "1:a", "a", "a|", "|a", "0:"]
    df = frame("a string, b string", *itertools.product(values, repeat=2))
    hashes = {
        digest for (digest,) in collect_sorted_rows(df.select(row_hash("a", "b")))
    }
    assert None not in hashes
    assert len(hashes) == len(values) ** 2


def test_version_id_has_microsecond_precision_and_ignores_session_time_zone(
    spark, frame
):
    rows = [(1, at("2024-01-01")), (1, at("2024-01-01 00:00:00.000001"))]

    def collect_version_ids():
        versions_df = frame("id int, since timestamp", *rows)
        return collect_sorted_rows(versions_df.select(version_id(["id"], "since")))

    baseline_ids = collect_version_ids()
    with configured(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert collect_version_ids() == baseline_ids
    assert [len(digest) for (digest,) in set(baseline_ids)] == [40, 40]
