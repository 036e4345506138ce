"""Vehicle star schema modelling: dimensions, row ids, facts, bridge table and flattened view."""
