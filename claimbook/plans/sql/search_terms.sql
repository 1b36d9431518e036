-- The distinct terms of all searches; no term is the empty term.
SELECT DISTINCT coalesce(busca, '') AS term FROM api_requests WHERE route = 'search'
