"""Test helpers for overriding Spark session settings and running small checks concurrently."""

from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from chartmill.settings import BROADCAST_BYTES, HOT_KEY_ROWS

# Force small tables through the large-table code paths: salted joins and no broadcasts. Also use a
# time zone far from UTC, which must not affect any result.
LARGE_TABLE_CONF = {
    HOT_KEY_ROWS.key: "12",
    BROADCAST_BYTES.key: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "Pacific/Auckland",
}


@contextmanager
def session_settings(spark, settings):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_checks_concurrently(request, check_fn) -> dict[str, Future]:
    """Run `check_fn` on the `name` parameter of each selected test that uses the calling fixture.

    Queries on small tables spend most of their time in planning, so several can run concurrently on
    one machine. Each test calls `result()` on the future for its name, which re-raises any
    exception from its check.
    """
    dependent_tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    names = [
        item.callspec.params["name"]
        for item in dependent_tests
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(check_fn, name) for name in names}
