"""Relational operators over DataFrames: statistics, dictionaries, profiles,
the time split, factor and neural models, evaluation, experiment analytics,
serving and export."""
