-- The prefix trie of a table `turns`. Every id of `conversations` starts at the root, even without a turn.
WITH said AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM turns
), steps AS (
    SELECT
        conv_id, row_number() OVER (PARTITION BY conv_id ORDER BY turn NULLS FIRST, role, text) AS depth,
        dense_rank() OVER (ORDER BY role, text) AS step,
        len(regexp_extract_all(text, '[^\x20\x09-\x0D]+')) AS n_tokens
    FROM said
    UNION ALL SELECT DISTINCT conv_id, 0, 0, 0 FROM conversations
), prefixes AS (
    SELECT
        *, list(step) OVER (PARTITION BY conv_id ORDER BY depth) AS prefix,
        depth = max(depth) OVER (PARTITION BY conv_id) AS is_last
    FROM steps WHERE conv_id IS NOT NULL
), members AS (
    SELECT *, lag(node) OVER (PARTITION BY conv_id ORDER BY depth) AS parent
    FROM (SELECT *, min(conv_id) OVER (PARTITION BY prefix) AS node FROM prefixes)
), nodes AS (
    SELECT
        node, depth, parent, n_tokens, count(*) AS n_convs,
        coalesce(string_agg(conv_id::VARCHAR, ',' ORDER BY conv_id) FILTER (is_last), '') AS ended_ids
    FROM members GROUP BY ALL
), children AS (
    SELECT parent AS node, depth - 1 AS depth, count(*) AS n_children FROM nodes GROUP BY 1, 2
), subtrees AS (
    -- A node lies in the subtree of every node that its smallest member has passed.
    SELECT
        above.node, above.depth, count(*) FILTER (c.n_children IS NULL) AS n_leaves,
        sum((n.n_convs - 1) * n.n_tokens)::BIGINT AS saved_tokens
    FROM nodes n
    LEFT JOIN children c ON c.node = n.node AND c.depth = n.depth
    JOIN members above ON above.conv_id = n.node AND above.depth <= n.depth
    GROUP BY ALL
)
SELECT
    node AS conv_id, depth, parent AS parent_conv_id, n_convs, coalesce(n_children, 0) AS n_children,
    n_leaves, saved_tokens, sha256(ended_ids) AS ends_sha256, n_tokens
FROM nodes JOIN subtrees USING (node, depth) LEFT JOIN children USING (node, depth)
