"""Registry of all reports, keyed by name."""

from __future__ import annotations

import inspect

from mailscope.plans import mail, messages, network, ranks, terms, topics

REPORTS = {
    name: function
    for module in (mail, messages, network, ranks, terms, topics)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and not name.startswith("_")
    and inspect.signature(function).return_annotation == "DataFrame"
}
