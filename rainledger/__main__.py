from rainledger.cli import main

raise SystemExit(main())
