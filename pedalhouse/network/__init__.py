"""Graph algorithms on the trip network, with stations as vertices and trips as edges."""
