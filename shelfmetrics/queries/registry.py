"""Registry of built-in queries by name, discovered by scanning the query subpackages."""

import importlib
import inspect
import pkgutil

from pyspark.sql import DataFrame

from shelfmetrics import queries

_QUERY_MODULES = [
    importlib.import_module(f"{queries.__name__}.{module_info.name}")
    for module_info in pkgutil.iter_modules(queries.__path__)
    if module_info.ispkg
]

QUERIES = {
    name: function
    for module in _QUERY_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and inspect.signature(function).return_annotation is DataFrame
}
