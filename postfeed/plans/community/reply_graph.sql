WITH edges AS (
    SELECT auteur, answered, count(*) AS replies, count(DISTINCT topic) AS topics
    FROM answers
    GROUP BY ALL
)
SELECT there.*, coalesce(back.replies, 0) AS replies_back
FROM edges AS there LEFT JOIN edges AS back
    ON back.auteur = there.answered AND back.answered = there.auteur
