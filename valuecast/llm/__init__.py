"""Jobs that prepare text corpora for training language models.

Each module holds one operator with a general interface; ``queries`` applies them
to the corpus tables. Nothing else in the library imports this subpackage.
"""

from valuecast.functions.shipping import ship_with_tasks

# Worker-side functions travel with their tasks, so executors need no installed copy.
ship_with_tasks(__name__)
