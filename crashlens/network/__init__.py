"""Graph analyses of the street network derived from accidents at junctions."""
