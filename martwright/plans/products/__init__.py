"""Jobs for a collection of food product documents in which every field but the ID is optional."""
