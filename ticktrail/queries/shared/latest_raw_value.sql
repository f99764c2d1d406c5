first($1 ORDER BY timestamp DESC NULLS LAST, id DESC NULLS LAST, $1 DESC) FILTER ($1 IS NOT NULL)
