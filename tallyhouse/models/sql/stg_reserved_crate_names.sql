SELECT unnest(['alloc', 'core', 'std']) AS name
