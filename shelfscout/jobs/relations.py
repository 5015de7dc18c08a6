"""Warehouse tables and views, and the dependencies between models."""

from shelfscout.sources.warehouse import Relation

RAW = Relation("raw", "raw_listings")
REJECTED = Relation("raw", "rejected_records")
LANDED_FILES = Relation("raw", "landed_files")
STAGING = Relation("staging", "stg_products")
QUARANTINE = Relation("staging", "quarantined_products")
DIMENSION = Relation("marts", "dim_products")
FACT = Relation("marts", "fct_product_metrics")
REPORT = Relation("marts", "product_quadrants")
LINEAGE = Relation("marts", "report_lineage")
HISTORY = Relation("marts", "product_history")
WEEKLY_REPORT = Relation("marts", "weekly_product_quadrants")

# Listed in build (topological) order.
MODEL_DEPENDENCIES = {
    STAGING: (RAW,),
    DIMENSION: (STAGING,),
    FACT: (STAGING,),
    REPORT: (DIMENSION, FACT),
}
MODELS = tuple(MODEL_DEPENDENCIES)


def get_model_and_downstream(name: str) -> list[Relation]:
    """Return the named model and every model that depends on it, directly or transitively."""
    selected = [model for model in MODELS if model.name == name]
    if not selected:
        raise ValueError(
            f"No model is called {name!r}; choose from {[model.name for model in MODELS]}"
        )
    for model, dependencies in MODEL_DEPENDENCIES.items():
        if any(upstream in selected for upstream in dependencies):
            selected.append(model)
    return selected
