"""Pipelines built from the operators: the mart as lazy layers and as nine materialized stages."""
