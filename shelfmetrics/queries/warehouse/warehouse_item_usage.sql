-- The layout changes no figure.
SELECT * FROM {{item_usage}}
