"""Restartable end-to-end job that generates recommendations for all users from a raw CSV export."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from latentshelf import defaults
from latentshelf.models.als import fit_als
from latentshelf.models.factors import FactorModel
from latentshelf.models.settings import AlsSettings
from latentshelf.operators.cleaning import keep_active_users, select_rating_triples
from latentshelf.operators.lists import list_entries
from latentshelf.sources.files import fingerprint
from latentshelf.sources.shelf_csv import read_shelf_rows
from latentshelf.sources.storage import Workspace, freeing_intermediates, materialize


@freeing_intermediates()
def recommend_from_csv(
    spark: SparkSession,
    csv_path: str,
    output_dir: str | None = None,
    rank: int = defaults.RANK,
    reg_param: float = defaults.REG_PARAM,
    list_length: int = defaults.NUM_RECOMMENDATIONS,
) -> DataFrame:
    """Save the cleaned `ratings`, the model and the `recommendations`, skipping completed stages on restart."""
    workspace = Workspace(spark, output_dir)
    settings = AlsSettings(rank, reg_param)
    ratings = workspace.stage(
        "ratings",
        {"csv": fingerprint(spark, csv_path)},
        lambda: keep_active_users(
            materialize(select_rating_triples(read_shelf_rows(spark, csv_path)))
        ),
    )
    model = FactorModel.stage(
        workspace,
        {"ratings": workspace.version("ratings"), **asdict(settings)},
        lambda: fit_als(ratings, settings),
    )
    return workspace.stage(
        "recommendations",
        {"model": workspace.version("user_vectors"), "list_length": list_length},
        lambda: list_entries(model.recommend(list_length)),
    )
