"""Update the history and marts as daily files arrive, with exactly-once semantics across restarts."""
