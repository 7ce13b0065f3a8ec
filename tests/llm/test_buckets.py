from tests.support import get_physical_plan
from wattloom.llm.buckets import NO_CLIQUE, build_comparison_cells
from wattloom.workspace import materialize


def test_entries_exploded_from_small_table_are_not_broadcast(spark):
    ids = materialize(spark.range(200))
    entries = ids.selectExpr(
        "explode(sequence(id div 2, 4999, 100)) as bucket",
        f"{NO_CLIQUE} as clique",
        "id",
    )
    cells = build_comparison_cells(entries, tile_rows=512)
    assert len(cells.collect()) == 200 * 50
    assert "Broadcast" not in get_physical_plan(cells)
