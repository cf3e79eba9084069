"""Sources and sinks: message files, the topic, keyed tables and the index."""
