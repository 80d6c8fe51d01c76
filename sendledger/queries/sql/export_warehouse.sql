SELECT * REPLACE (
  jyv::DOUBLE AS jyv, n_opens::BIGINT AS n_opens, opens_virales::BIGINT AS opens_virales,
  n_clicks::BIGINT AS n_clicks, clicks_virales::BIGINT AS clicks_virales
)
FROM estadistica
