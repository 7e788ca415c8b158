"""Queries that summarise the interaction history and the held-out feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from latentshelf.operators.cleaning import drop_unrated
from latentshelf.plans.inputs import DataFolder
from latentshelf.sources.schemas import USER_BOOK_KEY
