"""Refine and publish multiple objects whose services are ingested into a shared bronze log."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.chapters import BRONZE_COLUMNS, CHAPTERS
from refinery.operators.joins import lookup_join
from refinery.operators.shape import add_load_metadata
from refinery.plans.gold import publish
from refinery.plans.refine import latest_versions, add_quality_tags
from refinery.plans.silver import write_silver
from refinery.scratch import materialize, store_as_table
from refinery.sources.lakehouse import (
    GOLD,
    OBJECT_NAME_PATTERN,
    SILVER,
    Lakehouse,
    Product,
    ensure_layers,
)
from refinery.spec import Load, ProductSpec


def refresh_objects(
    lakehouse: Lakehouse,
    bronze: DataFrame,
    services: DataFrame,
    load: Load,
    spec: ProductSpec = CHAPTERS,
    *,
    max_workers: int = 4,
) -> list[Product]:
    """Refine a shared bronze log into separate tables and a view for each object in ``services``.

    Rows from unlisted services are skipped, as are object names that are invalid in a table name.
    The log is scanned and shuffled once, regardless of the number of objects. Up to ``max_workers``
    objects are then written concurrently, so that a small one does not leave the cluster idle.
    """
    valid_services = services.where(
        F.col("object_name").rlike(rf"^{OBJECT_NAME_PATTERN}\z")
    )
    routes = materialize(
        valid_services.select("source_url", F.lower("object_name").alias("object_name"))
    )
    object_names = routes.rows.select("object_name").distinct().collect()
    products = lakehouse.products(name for (name,) in object_names)
    if not products:
        return []

    routed_df = lookup_join(bronze.select(*BRONZE_COLUMNS), routes, ["source_url"])
    chapters = add_quality_tags(
        latest_versions(routed_df, by=["object_name"], spec=spec), spec
    )
    staged_df = store_as_table(
        add_load_metadata(chapters, load.run_id, load.at), "object_name"
    ).rows

    def write_object(product: Product) -> None:
        object_df = staged_df.where(F.col("object_name") == product.name).drop(
            "object_name"
        )
        write_silver(object_df, product, spec)
        publish(product, load)

    ensure_layers(products[0], (SILVER, GOLD))
    inherit_local_properties = inheritable_thread_target(lakehouse.spark)
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inherit_local_properties(write_object), product)
            for product in products
        ]
    for future in futures:
        future.result()
    return products
