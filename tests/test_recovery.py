"""The operators that run several jobs, while machines keep getting lost under them."""

from pyspark.sql.functions import col

from forecourt.operators.components import connected_components
from forecourt.operators.running import running_count, with_running_aggregates
from tests.support.faults import losing_machines
from tests.support.results import collect_by_key


def test_slices_from_sampled_bounds_still_number_every_row_once(cluster_like):
    rows = cluster_like.range(30_000).withColumn("key", col("id") % 2)
    with losing_machines(cluster_like, every=0.002):
        numbered = with_running_aggregates(
            rows, ["key"], ["id"], number=running_count()
        )
        numbers = collect_by_key(numbered, "id", "number")
    assert numbers == {n: n // 2 + 1 for n in range(30_000)}


def test_components_stay_whole(cluster_like):
    chains = (
        cluster_like.range(800).filter("id % 8 > 0").withColumn("before", col("id") - 1)
    )
    with losing_machines(cluster_like, every=0.002):
        roots = collect_by_key(
            connected_components(chains, "id", "before"), "node", "root"
        )
    assert roots == {n: n - n % 8 for n in range(800) if n % 8}
