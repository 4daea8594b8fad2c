"""Reports on demand, routes, stations and the fleet."""
