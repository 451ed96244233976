from roamtrace.cli import main

main()
