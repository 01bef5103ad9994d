"""Hyperparameter grids for the standard searches."""

from podiumfit.regression.tuning import grid

_ALPHA_VALUES = [step / 10 for step in range(11)]

ALPHA_SWEEP = grid(reg_param=[1.0], elastic_net_param=[*_ALPHA_VALUES[1:], 0.0])
ALPHA_STEPS = grid(reg_param=[1.0], elastic_net_param=_ALPHA_VALUES)
FULL_GRID = grid(
    reg_param=[0.01, 0.1, 1.0, 10.0],
    fit_intercept=[False, True],
    elastic_net_param=_ALPHA_VALUES,
)
QUICK_GRID = grid(
    reg_param=[0.1, 0.01],
    fit_intercept=[False, True],
    elastic_net_param=[0.0, 0.5, 1.0],
)
SPARSITY_GRID = grid(
    reg_param=[0.01, 0.1, 1.0, 10.0], elastic_net_param=[0.0, 0.3, 0.6, 0.9, 1.0]
)
CROSS_VALIDATION_GRID = grid(
    fit_intercept=[True, False],
    reg_param=[0.001, 0.01, 0.1, 1.0, 10.0],
    elastic_net_param=[0.0, 0.25, 0.5, 0.75, 1.0],
)
