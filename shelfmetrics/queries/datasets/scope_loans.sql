-- The exported columns of every loan of a live item owned in the standard scope.
SELECT * FROM {{circ_dimensions}}
WHERE copyid IN (SELECT copyid FROM {{live_items}} WHERE owning_lib IN {{scope_units}})
