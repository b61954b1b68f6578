"""Distributed model training and inference over DataFrames."""
