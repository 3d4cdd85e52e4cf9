"""Load, query and link the stored building footprint table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorplate.functions.geometry import BBOX_COLUMNS, has_valid_rings
from doorplate.functions.projection import STATE_PLANE_SRID
from doorplate.jobs.deliveries import (
    get_latest_records,
    get_discarded_records,
    unpack_folder,
)
from doorplate.jobs.linking import link_stored_table
from doorplate.jobs.reports import write_report
from doorplate.jobs.tables import build_blocks, store_table
from doorplate.operators.footprints import (
    DEFAULT_LOCALITY,
    curate_footprints,
    street_address,
)
from doorplate.operators.spatial import (
    INDEX_CELL_SIZE,
    get_bounding_boxes,
    explode_grid_cells,
)
from doorplate.session import run_concurrently, get_shuffle_partitions
from doorplate.sources.dbase import POSITION_COLUMNS, parse_shape_records
from doorplate.sources.schemas import FOOTPRINT_TYPES
from doorplate.storage.scratch import reuse, repartition_small_input
from doorplate.storage.store import TableLayout, Store

RAW_FOOTPRINTS = "raw_footprints"
FOOTPRINTS = "footprints"
FOOTPRINT_CELLS = "footprint_cells"
STRIP_DEGREES = 0.05


def get_footprint_layout() -> TableLayout:
    """Sort by latitude band, then longitude, so each file covers a small area and spatial queries can skip files."""
    return TableLayout(
        order_by=(F.floor(F.col("geom.min_y") / STRIP_DEGREES), "geom.min_x", "id")
    )


def ingest_shapes(
    store: Store,
    folder: str,
    srid: int = STATE_PLANE_SRID,
    declared: Mapping[str, str] = FOOTPRINT_TYPES,
) -> DataFrame:
    """Overwrite the raw footprint table with the attributes and rings from the folder's zipped shapefiles."""
    batches = unpack_folder(store, folder, RAW_FOOTPRINTS, with_shapes=True)
    return store.replace(RAW_FOOTPRINTS, parse_shape_records(batches, srid, declared))


def store_footprints(
    store: Store,
    shapes: DataFrame,
    srid: int = STATE_PLANE_SRID,
    locality: str = DEFAULT_LOCALITY,
) -> DataFrame:
    """Curate raw shapes and overwrite the footprint table with the result."""
    curated_df = reuse(
        curate_footprints(repartition_small_input(shapes), srid, locality)
    )
    return store_table(
        store, FOOTPRINTS, curated_df, "id", get_footprint_layout(), locality=locality
    )


def load_footprints(
    store: Store,
    folder: str,
    srid: int = STATE_PLANE_SRID,
    locality: str = DEFAULT_LOCALITY,
) -> DataFrame:
    """From zipped shapefiles to the footprint table. Records left out go to reports/footprints/set_aside."""
    raw_df = ingest_shapes(store, folder, srid)
    valid_df = raw_df.where(has_valid_rings("rings"))
    invalid_df = raw_df.where(~has_valid_rings("rings")).selectExpr(
        *POSITION_COLUMNS, "objectid", "'unusable shape' AS reason"
    )
    footprints, _ = run_concurrently(
        store.spark,
        lambda: store_footprints(store, get_latest_records(valid_df), srid, locality),
        lambda: write_report(
            store,
            "reports/footprints/set_aside",
            get_discarded_records(valid_df).unionByName(invalid_df),
        ),
    )
    return footprints


def find_footprints(
    store: Store, west: float, south: float, east: float, north: float
) -> DataFrame:
    """Return the stored footprints whose bounding box intersects the given bounds, in degrees."""
    min_x, min_y, max_x, max_y = (F.col(f"geom.{name}") for name in BBOX_COLUMNS)
    return store.read(FOOTPRINTS).where(
        (min_x <= east) & (max_x >= west) & (min_y <= north) & (max_y >= south)
    )


def index_footprints(
    store: Store, footprints: DataFrame, cell_size: float = INDEX_CELL_SIZE
) -> DataFrame:
    """Rebuild the grid index: one (cell_x, cell_y, id, bbox) row per cell a footprint's bounding box intersects."""
    key_columns = ("cell_x", "cell_y", "id")
    # Repartition between the x and y explodes to avoid skew: one huge footprint would otherwise go to a single task.
    x_cells = explode_grid_cells(get_bounding_boxes(footprints), cell_size, "x")
    x_cells = x_cells.repartition(get_shuffle_partitions(store.spark), "id", "cell_x")
    cells = explode_grid_cells(x_cells, cell_size, "y").select(
        *key_columns, *BBOX_COLUMNS
    )
    return store.replace(
        FOOTPRINT_CELLS, cells, TableLayout(order_by=key_columns), cell_size=cell_size
    )


def link_footprints(store: Store) -> DataFrame:
    """Populate address_id and match_confidence on the stored footprints by matching their address strings."""
    build_blocks(
        store, FOOTPRINTS, street_address(store.properties(FOOTPRINTS)["locality"])
    )
    return link_stored_table(store, FOOTPRINTS, layout=get_footprint_layout())
