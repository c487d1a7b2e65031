"""Exact distance joins and density clustering on the sphere, built from equi-joins on grid cells."""
