SELECT vote.genre, count(*) AS n_lines, count(*) - count(vote.votes) AS n_null,
       min(vote.votes) AS min_votes, max(vote.votes) AS max_votes
FROM (SELECT unnest(genres) AS vote FROM good_genre_lines)
GROUP BY ALL
