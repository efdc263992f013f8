WITH RECURSIVE peers AS (
    SELECT unnest([symbol_a, symbol_b]) AS symbol, unnest([symbol_b, symbol_a]) AS peer, correlation
    FROM pair_correlations
    WHERE correlation > 0
),
best AS (SELECT symbol, first(peer ORDER BY correlation DESC, peer) AS best_peer FROM peers GROUP BY ALL),
links AS (SELECT unnest([symbol, best_peer]) AS one, unnest([best_peer, symbol]) AS other FROM best),
reach AS (
    SELECT DISTINCT symbol, symbol AS reached FROM watchlists
    UNION
    SELECT symbol, other FROM reach JOIN links ON one = reached
)
SELECT symbol, min(reached) AS group_symbol, count(*) AS group_size FROM reach GROUP BY ALL
