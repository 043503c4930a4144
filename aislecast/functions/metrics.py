"""Forecast error metrics as aggregate expressions. Division by zero returns null."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def weighted_mse(forecast: Column, actual: Column, weight: Column) -> Column:
    return F.try_divide(F.sum(weight * (forecast - actual) ** 2), F.sum(weight))


def weighted_rmse(forecast: Column, actual: Column, weight: Column) -> Column:
    """Return weighted RMSE, or the normalised weighted root mean squared log error (NWRMSLE) for log-scale inputs."""
    return F.sqrt(weighted_mse(forecast, actual, weight))


def bias(forecast: Column, actual: Column) -> Column:
    """Return the relative error of the forecast total. Positive values indicate over-forecasting."""
    return F.try_divide(F.sum(forecast), F.sum(actual)) - 1


def wmape(forecast: Column, actual: Column) -> Column:
    """Return the total absolute error as a fraction of the actual total."""
    return F.try_divide(F.sum(F.abs(forecast - actual)), F.sum(actual))


def damped_wmape(forecast: Column, actual: Column) -> Column:
    """Return the absolute difference between the summed log1p absolute errors and the actual total, over that total."""
    damped_error = F.sum(F.log1p(F.abs(forecast - actual)))
    return F.try_divide(F.abs(damped_error - F.sum(actual)), F.sum(actual))


def smape(forecast: Column, actual: Column, condition: Column) -> Column:
    """Return symmetric MAPE over rows matching ``condition``. A zero forecast or actual scores the maximum of 2."""
    relative_error = 2 * F.abs(forecast - actual) / (forecast + actual)
    return F.avg(
        F.when(
            condition,
            F.when((forecast == 0) | (actual == 0), 2.0).otherwise(relative_error),
        )
    )
