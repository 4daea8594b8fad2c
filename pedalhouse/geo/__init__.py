"""Current and historical station locations, and the map layers derived from them."""
