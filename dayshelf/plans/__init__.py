"""Pipeline jobs that compose operators to build each layer's tables from a raw source."""
