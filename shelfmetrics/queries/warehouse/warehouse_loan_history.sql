-- The layout changes no row.
SELECT * FROM {{circ_dimensions}}
