from shopstrata.cli import main

raise SystemExit(main())
