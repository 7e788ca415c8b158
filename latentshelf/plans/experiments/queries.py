"""Queries that run end-to-end experiments on the history. A rerun resumes from `output_dir`, if given."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from latentshelf.functions.columns import utc_date
from latentshelf.operators.cleaning import clean_ratings, get_distinct_rated_events
from latentshelf.operators.ids import add_ids
from latentshelf.plans.inputs import DataFolder
from latentshelf.sources.storage import Workspace
from latentshelf.sources.tables import table_path

FIRST_TEST_DAY = datetime.date(2024, 2, 1)
