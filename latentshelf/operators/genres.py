"""Operators for readers' genre votes. Label matching is sensitive to case, whitespace and Unicode form."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    desc,
    inline,
    inline_outer,
    isnull,
    md5,
    regexp_replace,
    row_number,
    substring,
)

from latentshelf.functions.columns import ascii_lower
from latentshelf.operators.joins import join_dimension
from latentshelf.sources.schemas import USER_BOOK_KEY
from latentshelf.sources.storage import materialize

_SLUG_LENGTH = 40


def explode_genre_votes(book_genres: DataFrame) -> DataFrame:
    """Explode `genres` into genre and votes columns. A null or empty array yields one row with both null."""
    return book_genres.select(
        *(
            inline_outer(name) if name == "genres" else name
            for name in book_genres.columns
        )
    )


def profile_genre_labels(book_genres: DataFrame) -> DataFrame:
    """Return the occurrence count, null vote count and vote range of each genre label in the raw records."""
    return (
        book_genres.select(inline("genres"))
        .groupBy("genre")
        .agg(
            count("*").alias("n_lines"),
            count_if(isnull("votes")).alias("n_null"),
            F.min("votes").alias("min_votes"),
            F.max("votes").alias("max_votes"),
        )
    )


def attach_genres(
    df: DataFrame, book_genres: DataFrame, book_map: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join rows to their book's genre records via the id map. Duplicate keys on either side fan out."""
    return join_dimension(
        df,
        join_dimension(book_genres.select("book_key", "genres"), book_map, "book_key"),
        "book_id",
        how,
    )


def genre_weights(book_genres: DataFrame, book_map: DataFrame) -> DataFrame:
    """Sum the positive votes per mapped book and non-empty label, returning (book_id, genre, votes)."""
    vote_totals = (
        book_genres.select("book_key", inline("genres"))
        .filter((col("votes") > 0) & (col("genre") != ""))
        .groupBy("book_key", "genre")
        .agg(F.sum("votes").alias("votes"))
    )
    return join_dimension(vote_totals, book_map, "book_key").select(
        "book_id", "genre", "votes"
    )


def with_genre_shares(weights: DataFrame) -> DataFrame:
    """Add `genre_share`, which sums to 1 per book, and `is_main` for the top-voted genre, with ties broken by label."""
    book_window = Window.partitionBy("book_id")
    return weights.withColumns(
        {
            "genre_share": col("votes")
            / F.sum(col("votes").cast("double")).over(book_window),
            "is_main": row_number().over(book_window.orderBy(desc("votes"), "genre"))
            == 1,
        }
    )


def with_main_genre(books: DataFrame, weights: DataFrame) -> DataFrame:
    """Add each book's `main_genre`, null if it has no votes."""
    main_genres = (
        with_genre_shares(weights)
        .filter("is_main")
        .select("book_id", col("genre").alias("main_genre"))
    )
    return books.join(main_genres, "book_id", "left")


def build_user_genre_profiles(ratings: DataFrame, weights: DataFrame) -> DataFrame:
    """Compute the rating count, weighted share of ratings and weighted mean rating per user and genre."""
    pair_totals = ratings.groupBy(*USER_BOOK_KEY).agg(
        count("*").alias("n"), F.sum("rating").alias("stars")
    )
    shares = with_genre_shares(weights).select("book_id", "genre", "genre_share")
    user_genre_totals = (
        join_dimension(pair_totals, shares, "book_id")
        .groupBy("user_id", "genre")
        .agg(
            F.sum("n").alias("n_ratings"),
            F.sum(col("n") * col("genre_share")).alias("reading"),
            F.sum(col("stars") * col("genre_share")).alias("stars"),
        )
    )
    return user_genre_totals.select(
        "user_id",
        "genre",
        "n_ratings",
        (col("reading") / F.sum("reading").over(Window.partitionBy("user_id"))).alias(
            "taste_share"
        ),
        (col("stars") / col("reading")).alias("mean_rating"),
    )


def slugify_genre(genre: Column) -> Column:
    """Convert a label to a short, readable ASCII directory name that is unique even when case is ignored."""
    slug = substring(
        regexp_replace(ascii_lower(genre), "[^a-z0-9]+", "-"), 1, _SLUG_LENGTH
    )
    return concat_ws("-", slug, md5(genre))


def assign_genre_subsets(interactions: DataFrame, weights: DataFrame) -> DataFrame:
    """Return one row per interaction and `genre` of its book, with the output directory name in `subset`."""
    book_subsets = materialize(
        weights.select("book_id", "genre", slugify_genre(col("genre")).alias("subset"))
    )
    return join_dimension(interactions, book_subsets, "book_id")
